"""navpanel: a Spark-native builder of fund-by-quarter panels from fund filings.

The library turns quarterly filing indexes, landed filing texts and prospectus
risk/return archives into a table with one row per fund per quarter: net assets
from holdings reports beside expense ratios and returns from prospectuses.
Every step is a DataFrame job; see the README for the map of modules.
"""

__all__ = ["constants"]
