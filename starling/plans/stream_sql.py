"""Reference SQL (DuckDB dialect) for the streaming jobs: the result once the whole table has arrived."""

from starling.plans.cf_sql import TRAIN_CTE

# Business means over the latest rating of each pair, the state the stream converges to.
RATING_MEANS_STREAM = (f"WITH {TRAIN_CTE} SELECT business_id, count(*) AS n, avg(stars) AS mean_stars "
                       "FROM train GROUP BY 1")
