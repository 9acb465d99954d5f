"""A hand-made travel data set with one case per load rule.

Every name, code and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from skyledger import schemas
from skyledger.sources.raw import RawFeeds

ARRIVED = dt.datetime(2020, 1, 1, 9, 0, 0)

TRAVELLERS = [
    (0, "Alpha", "Ana", "female", 30),
    (1, "Alpha", "Bo", "male", 41),
    (2, "Beta", "Ana", "none", 25),
    (3, "Beta", "Cy", "male", 58),
]

# travelCode, userCode, from, to, flightType, price, time, distance, agency, date
FLIGHTS = [
    (10, 0, "North", "South", "economic", 100.00, 1.50, 600.00, "AirA", "02/27/2020"),
    (10, 0, "South", "North", "economic", 110.00, 1.50, 600.00, "AirA", "03/02/2020"),
    (11, 1, "North", "East", "premium", 300.00, 2.00, 800.00, "AirB", "2/29/2020"),
    (12, 2, "South", "East", "premium", 250.00, 1.00, 400.00, None, "04/01/2020"),
    (14, 9, "North", "South", "economic", 90.00, 1.50, 600.00, "AirA", "03/05/2020"),
]

# travelCode, userCode, name, place, days, price, total, date
STAYS = [
    (10, 0, "Hotel A", "South", 4, 50.00, 200.00, "02/27/2020"),
    (11, 2, "Hotel B", "East", 2, 80.00, 160.00, "03/01/2020"),
    (12, 2, "Hotel B", "East", 3, 80.00, 240.00, "04/02/2020"),
    (13, 2, "Hotel A", "East", 1, 70.00, 70.00, "03/10/2020"),
]


def hand_feeds(spark) -> RawFeeds:
    return RawFeeds(
        travellers=spark.createDataFrame(TRAVELLERS, schemas.TRAVELLERS),
        flight_legs=spark.createDataFrame([r + (ARRIVED,) for r in FLIGHTS], schemas.FLIGHT_LEGS),
        hotel_stays=spark.createDataFrame([r + (ARRIVED,) for r in STAYS], schemas.HOTEL_STAYS),
    )
