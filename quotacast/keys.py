"""Key columns for series and groups, and their CSV header names."""

GROUP_KEYS = ("region", "bu")
SERIES_KEYS = ("region", "bu", "master_account_id", "product")
FACT_SERIES_KEYS = ("master_account_id", "product_id", "bu_region_id")

# Dimension columns of a wide revenue sheet: table column name -> CSV header.
HEADERS = {
    "region": "Region",
    "master_account_id": "Master_Account_Id",
    "account_name": "Account_Name",
    "industry": "Industry",
    "account_size": "Account_Size",
    "product": "Product",
    "bu": "BU",
}
