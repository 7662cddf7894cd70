"""A small shop, made up for the tests, with every fault that the star schema handles."""

import datetime as dt

from goldleaf.plans.schemas import SOURCE_SCHEMAS

D = dt.date

ROWS = {
    "crm_cust_info": [
        (1, "CU1", " Ann ", "Lee", "S", "F", D(2020, 1, 1)),
        (1, "CU1", "Anna", "Lee", "M", "F", D(2021, 1, 1)),      # the newer record stays
        (2, "CU2", "Bo", "Ray", None, "X", D(2020, 1, 1)),       # gender comes from the ERP
        (3, "CU3", "Cy", "Fox", "m ", None, None),               # no location
        (None, "CU9", "No", "Id", "S", "F", D(2020, 1, 1)),
    ],
    "erp_cust_az12": [("NASCU1", D(1990, 5, 1), "Male"), ("CU2", D(2999, 1, 1), "M"), ("CU3", None, "?")],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2", "USA"), ("CU-2", "USA")],  # a repeated id doubles customer 2
    "crm_prd_info": [
        (10, "AA-BB-P1", "Old", 5, "M ", D(2019, 1, 1), None),
        (11, "AA-BB-P1", "New", 6, "M ", D(2020, 1, 1), None),
        (12, "AA-CC-P2", "Two", None, "r", D(2018, 1, 1), None),
        (13, "XX-YY-P2", "Too", 7, None, D(2021, 1, 1), None),   # the same number under another raw key
    ],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes"), ("AA_CC", "Parts", "Bolt", "No")],
    "crm_sales_details": [
        ("SO1", "P1", 1, 20200115, 20200120, 20200125, 100, 2, 50),
        ("SO1", "P2", 1, 20200115, 20200120, 20200110, 7, 1, 7),     # counts for both products P2
        ("SO2", "P1", 2, 20200210, 20200210, 20200220, 30, 3, 10),   # counts for both customers 2
        ("SO3", "P1", None, 0, 20200301, 20200305, 5, 1, 5),
        ("SO4", "P9", 3, 20200212, 20200215, 20200220, 4, 1, 4),     # unknown product
        ("SO5", "P1", 8, 20200213, 20200214, 20200220, 9, 1, 9),     # unknown customer
    ],
}


def write(spark, folder, **replaced):
    """Write the shop's extracts to ``folder``, some of them with other rows."""
    for name, rows in {**ROWS, **replaced}.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
