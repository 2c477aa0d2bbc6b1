-- The eleven agreed topics.
SELECT unnest([
    'UI/UX Issue', 'Performance Issue', 'Bug / Error', 'Billing Issue', 'Feature Request',
    'Feature Praise', 'Customer Support', 'General Positive', 'General Negative',
    'Shipping / Delivery', 'Other'
])
