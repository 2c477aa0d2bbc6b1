"""Detect license texts and notices using templates with optional and replaceable regions."""

from hearsift.llm.licenses.scan import scan_licenses
from hearsift.llm.licenses.templates import MENTIONS, TEMPLATES, Template

__all__ = ["MENTIONS", "TEMPLATES", "Template", "scan_licenses"]
