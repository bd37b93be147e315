"""Small synthetic test tables covering ties, nulls, duplicates and boundary cases."""

import random
from datetime import date, timedelta

from farefolio.schema import DROPOFF_TIME, TRIP_COLUMNS
from tests.support import at, make_message, make_trip

# February has no file, and 02:00 on 10 March falls in the test session time zone's DST gap.
FILE_MONTHS = (date(2023, 12, 1), date(2024, 1, 1), date(2024, 3, 1))
PEAK_TIMES = (
    "2023-12-31 23:00",
    "2024-01-07 23:30",
    "2024-01-31 22:00",
    "2024-03-10 01:00",
)

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Harbour", "Airport"),
    (3, None, "", "airport"),
    (4, "Unknown", None, "Airport"),
    (5, "N/A", ' Old "Quay", Gate\\2 ', "None"),
    (6, "", "Côte\nBasse", " N/A"),
]

ZONE_FILES = [
    (
        date(2024, 3, 1),
        "LocationID,Borough,Zone,service_zone\n1,North,Harbour,Core\n2,North,harbour,Airport\n"
        '7,,"",\n8,South,First,Outer\n8,South,Last,Outer\n1.5,South,Half,Outer',
    ),
    (
        date(2024, 2, 1),
        '\ufeff"LocationID","Borough","Zone","service_zone"\r\n"1","North","Docks","Core"\r\n\r\n'
        '3,,,airport\r\n5,N/A," Old ""Quay"", Gate\\2 ",None\r\ntbd,South,New,Outer\r\n'
        "9,South\r\n,South,New,Outer\r\n9,South,New, Upper,Outer\r\n4,Unknown,,Airport\r\n",
    ),
    (date(2024, 4, 1), "LocationID,Borough,Zone,service_zone\n7,,,\n7,,,\n"),
    (date(2024, 5, 1), ""),
]

TEXTS = [
    "h *** START OF X *** body *** END OF X *** f",
    "\ufeffh ***START OF\r\nX***one\r\ntwo\rthree\n\n***END OF",
    "h *** START OF X *** body without an end",
    "*** END OF X *** m *** START OF X *** t",
    "*** START OF X body *** END OF X ***",
    "*** START OF X **** END OF X ***",
    "*** start of x *** b *** end of",
    "😀😀 h *** START OF X ***b😀dy*** END OF X *** *** START OF Y ***z*** END OF Y ***",
    "\ufeff\ufeffDon't STOP don’t 'tis '' café naïve a1b well-known \u212aelvin",
    "a\x0bb\x0cc\x1cd\x1de\x1ef\x85g\u2028h\u2029\r\r\n",
    "\n",
    "",
    None,
    "the zebra, the yak and the zebra " * 3000,
]


def trips() -> list[dict]:
    rng = random.Random(7)
    rows = []
    for _ in range(900):
        pickup = at(rng.choice(PEAK_TIMES)) + timedelta(minutes=5 * rng.randrange(36))
        if rng.random() < 0.2:
            pickup += timedelta(
                days=rng.randrange(-40, 40), microseconds=rng.randrange(10**9)
            )
        fare = rng.choice(
            [10.0, 10.0, 10.0, 10.125, 12.53, 1.005, 0.004, 0.0, -10.0, 91.37]
        )
        tip = rng.choice([0.0, 0.55, 2.03, 2.3, 31.0, -1.0])
        row = make_trip(
            pickup,
            rng.choice([0, 0.01, 5, 5, 10, 12.51, 60, 3000, -5]),
            vendorid=rng.choice([1, 1, 2]),
            passenger_count=rng.choice([1, 1, 1, 1, 2, 5, 0]),
            trip_distance=rng.choice([0.31, 2.0, 2.0, 2.57, 7.13, 500.0, 0.0]),
            ratecodeid=rng.choice([1, 1, 2, 99]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, -7, 2**40]),
            dolocationid=rng.choice([1, 2, 2, 2, 4, 77]),
            payment_type=rng.choice([1, 1, 1, 1, 0, 2, 5, 9, -1, 2**32 + 1]),
            fare_amount=fare,
            tip_amount=tip,
            total_amount=round(
                fare + tip + rng.choice([1.5, 1.5, 1.49, 4.0, -20.0]), 3
            ),
            file_month=rng.choice(FILE_MONTHS),
        )
        rows.append(row | {name: None for name in TRIP_COLUMNS if rng.random() < 0.03})
    republished = [row | {"file_month": rng.choice(FILE_MONTHS)} for row in rows[:60]]
    return [
        *rows,
        *republished,
        *[make_trip("2004-01-01 00:00", file_month=FILE_MONTHS[1])] * 40,
    ]


def generate_feed_messages() -> list[dict]:
    rng = random.Random(11)
    trip_rows = trips()
    bad_payloads = [
        None,
        "",
        "meter offline",
        '{"vendorid":2,"tpep',
        "[]",
        '{"fare_amount":"9"}',
        "{}",
    ]
    rows = []
    for message_id in rng.sample(range(10_000), 500):
        trip = rng.choice(trip_rows[:300])
        row = make_message(
            message_id,
            rng.choice([None, 0, *rng.sample(range(150), 8)]),
            trip,
            revision=rng.choice([1, 1, 1, 1, 2, 2, 3, 70_000, 200_000]),
            voided=rng.random() < 0.15,
        )
        row["received_at"] = row["sent_at"] + timedelta(
            minutes=rng.choice([-1, 0, 110, 120, 121])
        )
        if rng.random() < 0.15:
            row["payload"] = rng.choice(bad_payloads)
        if trip[DROPOFF_TIME] is None:
            row["sent_at"] = None
        rows.append(row)
    return rows + rng.choices(rows, k=120)


def weather() -> list[tuple]:
    rng = random.Random(13)
    timestamps = [
        at(peak) + timedelta(minutes=offset)
        for peak in PEAK_TIMES
        for offset in (-120, 95, 100)
    ]
    return [
        (
            report_id,
            timestamp,
            rng.choice([None, 0.0, 4.5]),
            rng.choice([None, 0.0, 1.5, 2.0]),
        )
        for report_id, timestamp in enumerate(timestamps + timestamps[::2])
    ]


def tables() -> dict[str, list]:
    return {
        "trips": trips(),
        "zones": ZONES,
        "zone_files": ZONE_FILES,
        "books": [(index, index % 6, text) for index, text in enumerate(TEXTS)],
        "trip_feed": generate_feed_messages(),
        "weather": weather(),
        "documents": [
            *(
                (index, text, ("en", "EN", None)[index % 3])
                for index, text in enumerate(TEXTS)
            ),
            (99, None, "xx"),
        ],
    }
