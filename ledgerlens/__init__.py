"""ledgerlens: company-filings analytics on Spark.

Loads reported XBRL facts and vendor quotes, resolves restatements, maps
accounting tags to standard statement lines and computes trailing KPIs,
enterprise values, peer valuation multiples and buyout returns for every
company, peer group and scenario at once, as DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
