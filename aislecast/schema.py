"""Column names, hierarchy levels and default periods shared by all jobs."""

SERIES_KEY = "item_store"
RUN_KEY = "run_name"
ID_SEPARATOR = "__"
HIERARCHY_IDS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")

# A cell is a store-department pair: the finest grain whose cardinality is independent of item count.
CELL_IDS = ("state_id", "store_id", "cat_id", "dept_id")

# Key columns that identify a member of each hierarchy level.
LEVEL_KEYS = {
    "total": (),
    "state_id": ("state_id",),
    "store_id": ("store_id",),
    "cat_id": ("cat_id",),
    "dept_id": ("dept_id",),
    "state_cat": ("state_id", "cat_id"),
    "store_dept": ("store_id", "dept_id"),
    "item_id": ("item_id",),
    "item_store": (SERIES_KEY,),
}
TOTAL_MEMBER = "all"
ALL_LEVELS = tuple(LEVEL_KEYS)
SUMMARY_LEVELS = ("total", *CELL_IDS)
PLAN_LEVELS = (*SUMMARY_LEVELS, "item_store")

# The calendar column that flags SNAP benefit days, for each state that has one.
SNAP_COLUMNS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}

HORIZON_DAYS = 28
LAG_DAYS = (7, 14, 28)
ROLLING_DAYS = (7, 28)
WARMUP_DAYS = max(LAG_DAYS)
LOOKBACK_DAYS = max(*LAG_DAYS, *ROLLING_DAYS)
