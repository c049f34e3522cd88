"""Fixed values of the fund-filing data model."""

# Holdings report forms the loads keep, compared exactly.
HOLDINGS_FORMS = ("N-Q", "N-Q/A", "NPORT-P", "NPORT-P/A")
NQ_FORMS = ("N-Q", "N-Q/A")
NPORT_FORMS = ("NPORT-P", "NPORT-P/A")

# The six prospectus measure tags, in the order the measure columns follow.
PROSPECTUS_TAGS = (
    "ExpensesOverAssets",
    "NetExpensesOverAssets",
    "AverageAnnualReturnYear01",
    "AverageAnnualReturnYear05",
    "AverageAnnualReturnYear10",
    "AverageAnnualReturnSinceInception",
)

# Pivot column names for those tags, same order.
PIVOT_MEASURES = (
    "expenses_over_assets",
    "net_expenses_over_assets",
    "return_1yr",
    "return_5yr",
    "return_10yr",
    "return_since_inception",
)

# Stored prospectus measure columns, same order.
PROSPECTUS_MEASURES = (
    "expense_ratio",
    "net_expense_ratio",
    "avg_ann_1yr_return",
    "avg_ann_5yr_return",
    "avg_ann_10yr_return",
    "avg_ann_return_since_inception",
)

# Panel average columns for those measures, same order.
PANEL_MEASURES = (
    "average_expense_ratio",
    "average_net_expense_ratio",
    "average_annual_1yr_return",
    "average_annual_5yr_return",
    "average_annual_10yr_return",
    "average_annual_return_since_inception",
)

# Text values that archive members use for a missing value.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA",
)

# Earliest index date read when no holdings are stored yet.
HOLDINGS_FLOOR = "1993-01-01"
# Default first year of prospectus archives.
PROSPECTUS_START_YEAR = 2011
# Default fetch prefix of filing texts.
FILING_BASE_URL = "archives/"

# Column layouts of the stored tables.
HOLDINGS_COLUMNS = (
    "adsh", "filing_type", "filing_date", "period_end_date", "series_id",
    "net_assets", "source_quarter",
)
PROSPECTUS_COLUMNS = (
    "adsh", "filing_type", "filing_date", "effective_date", "class_id",
    *PROSPECTUS_MEASURES, "source_quarter",
)
ENTITY_COLUMNS = ("class_id", "series_id", "cik", "company")

PANEL_COLUMNS = (
    "holdings_filing_type", "prospectus_filing_type", "cik_impute", "company_impute",
    "series_id", "quarter_end_date", "average_net_assets",
    "average_expense_ratio", "average_expense_ratio_impute",
    "average_net_expense_ratio", "average_net_expense_ratio_impute",
    "average_annual_1yr_return", "average_annual_5yr_return",
    "average_annual_10yr_return", "average_annual_return_since_inception",
)
