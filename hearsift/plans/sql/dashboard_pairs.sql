FROM ({{pairs}}) WHERE feedback_date BETWEEN DATE '2025-04-28' AND DATE '2025-06-22'
