"""Reports against their DuckDB reference SQL on the given tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from ergwire.operators import articles as ao
from ergwire.operators import feeds as fo
from ergwire.plans import article_jobs, feed_jobs

TABLES = ["feeds", "feed_polls", "article_pages", "articles"]

CASES = [
    (article_jobs.to_utc, ao.TO_UTC_SQL),
    (article_jobs.daily_volume, ao.DAILY_VOLUME_SQL),
    (article_jobs.daily_sentiment, ao.DAILY_SENTIMENT_SQL),
    (article_jobs.source_daily_volume, ao.SOURCE_DAILY_VOLUME_SQL),
    (article_jobs.date_bounds, ao.DATE_BOUNDS_SQL),
    (article_jobs.kpis, ao.KPIS_SQL),
    (article_jobs.sentiment_label_mix, ao.SENTIMENT_LABEL_MIX_SQL),
    (article_jobs.topic_filter, ao.TOPIC_FILTER_SQL),
    (article_jobs.date_range_filter, ao.DATE_RANGE_FILTER_SQL),
    (article_jobs.source_options, ao.SOURCE_OPTIONS_SQL),
    (article_jobs.duplicate_url_audit, ao.DUPLICATE_URL_AUDIT_SQL),
    (article_jobs.eastern_display, ao.EASTERN_DISPLAY_SQL),
    (feed_jobs.feed_uptime_daily, fo.FEED_UPTIME_DAILY_SQL),
    (feed_jobs.page_fetch_outcomes, fo.PAGE_FETCH_OUTCOMES_SQL),
    (feed_jobs.feed_catalog, fo.FEED_CATALOG_SQL),
    (feed_jobs.feed_catalog_group, fo.FEED_CATALOG_GROUP_SQL),
]


def _norm(df):
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for v in rec:
            if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            elif isinstance(v, float):
                row.append(round(v, 9))
            elif isinstance(v, pd.Timestamp):
                row.append((v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat())
            elif hasattr(v, "isoformat"):
                row.append(pd.Timestamp(v).isoformat())
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    assert _norm(job(spark, base).toPandas()) == _norm(con.execute(sql).df())
