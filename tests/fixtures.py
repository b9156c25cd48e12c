"""Small hand-built inputs with the edge cases the generated tables lack.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pinglake.schemas import PING_LOG

T = dt.datetime

# The edge-case ping log: rows on both day bounds, an order spanning midnight,
# a late ping stored after "arrived", a duplicate message, one courier with two
# orders, a null key and a row holding only its key.
EDGE_PINGS = [
    (1, 43, 1, "start", T(2024, 1, 1, 0, 0, 0), 52.336, 4.889),
    (2, 86, 2, "start", T(2024, 1, 1, 23, 59, 30), 52.336, 4.889),
    (3, 43, 1, "on_the_way", T(2024, 1, 1, 23, 59, 40), 52.333, 4.886),
    (4, 43, 1, "arrived", T(2024, 1, 2, 0, 0, 0), 52.329, 4.882),
    (5, 43, 1, "on_the_way", T(2024, 1, 1, 23, 59, 50), 52.331, 4.884),
    (6, 86, 2, "on_the_way", T(2024, 1, 2, 0, 0, 0, 1000), 52.334, 4.887),
    (7, 86, 2, "on_the_way", T(2024, 1, 2, 0, 0, 0, 1000), 52.334, 4.887),
    (8, 129, 2, "on_the_way", T(2024, 1, 2, 9, 0, 0), 52.330, 4.880),
    (9, None, 3, "start", T(2024, 1, 2, 10, 0, 0), 52.336, 4.889),
    (10, 172, None, None, None, None, None),
]


def edge_log(spark):
    rows = [r + ("{}", r[4].date() if r[4] else None) for r in EDGE_PINGS]
    return spark.createDataFrame(rows, PING_LOG)
