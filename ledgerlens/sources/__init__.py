"""Scans of landed inputs: directory, company-facts and submissions documents,
vendor quote payloads and tag mappings."""
