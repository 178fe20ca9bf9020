"""The Spark parsers and their SQL statements agree on random messy text."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from salesdeck.functions import parse_timestamp, price_number
from salesdeck.operators.duckdb_sql import PRICE_SQL, TIMESTAMP_SQL, _strip


def _random_texts(seed: int) -> tuple[list[str], list[str]]:
    # Made-up text: digits mixed with separators, signs, exponents, currency and letters.
    rng = random.Random(seed)
    price_chars = list("0123456789") * 3 + list(".,-+eE ฿") + ["\t", " ", "a", "x"]
    prices = ["".join(rng.choice(price_chars) for _ in range(rng.randint(0, 8))) for _ in range(1500)]
    time_parts = list("0123456789") * 2 + list("/-: T") + ["Jan", "may", "Sept", "  "]
    times = ["".join(rng.choice(time_parts) for _ in range(rng.randint(6, 14))) for _ in range(1500)]
    times += [
        f"{rng.randint(0, 35):02d}/{rng.randint(0, 14):02d}/{rng.randint(1990, 2030)} "
        f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}"
        for _ in range(500)
    ]
    times += [
        f"{rng.randint(1990, 2030)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}T"
        f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        for _ in range(500)
    ]
    times += [f"{rng.randint(1, 13)}/{rng.randint(1, 32)}/{rng.randint(1990, 2030)}" for _ in range(500)]
    return prices, times


def test_parsers_agree_with_sql(spark):
    prices, times = _random_texts(7)
    got_prices = [r[0] for r in spark.createDataFrame([(p,) for p in prices], "t string").select(price_number(F.col("t"))).collect()]
    got_times = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(parse_timestamp(F.col("t"))).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE p (t VARCHAR, i INTEGER)")
    con.executemany("INSERT INTO p VALUES (?, ?)", [(p, i) for i, p in enumerate(prices)])
    stripped = _strip(f"regexp_replace({_strip('t')}, '[฿,]', '', 'g')")
    want_prices = [
        r[0]
        for r in con.execute(
            f"SELECT {PRICE_SQL.replace('_p', '_p0')} FROM (SELECT *, {stripped} AS _p0 FROM p) ORDER BY i"
        ).fetchall()
    ]
    con.execute("CREATE TABLE q (t VARCHAR, i INTEGER)")
    con.executemany("INSERT INTO q VALUES (?, ?)", [(t, i) for i, t in enumerate(times)])
    want_times = [
        r[0] for r in con.execute(f"SELECT {TIMESTAMP_SQL} FROM (SELECT *, {_strip('t')} AS _t FROM q) ORDER BY i").fetchall()
    ]
    assert [(p, g) for p, g, w in zip(prices, got_prices, want_prices) if g != w] == []
    assert [(t, g) for t, g, w in zip(times, got_times, want_times) if g != w] == []
