"""Small input tables covering edge cases that are rare in generated data.

All names, amounts and malformed files here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from quotacast.functions.months import add_months
from quotacast.sources.tables import Inputs

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
BOM = "\N{BYTE ORDER MARK}"
HEADER = "Region,Master_Account_Id,Account_Name,Industry,Account_Size,Product,BU"
GOAL_HEADER = "Region,BU,Rev_2018_To_Be_Allocated"
SEASON = [-30, -20, -10, 0, 10, 20, 30, 20, 10, 0, -10, -20]


def write_table(output_dir, table_name, rows):
    schema = Inputs(None, output_dir).schema(table_name)
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(schema.items())
    }
    pq.write_table(pa.table(columns), f"{output_dir}/{table_name}.parquet")


def history_row(
    region,
    bu,
    account_id,
    product,
    monthly_revenue,
    name="Acme",
    industry="Retail",
    size="Small",
):
    return (region, account_id, name, industry, size, product, bu, *monthly_revenue)


def history_rows():
    rng = random.Random(7)

    def sample_revenue(level):
        return [round(level * rng.uniform(0.5, 1.5), 2) for _ in range(24)]

    duplicated_revenue = sample_revenue(80)
    refunded_revenue = sample_revenue(300)
    return [
        history_row(
            "North", "Cloud", 1, "Core", [100.0 + 10 * t for t in range(1, 25)]
        ),
        history_row(
            "North", "Cloud", 2, "Core", [250.0 - 10 * t for t in range(1, 25)]
        ),
        history_row(
            "North",
            "Cloud",
            3,
            "Core",
            [200.0 + 5 * t + SEASON[(t - 1) % 12] for t in range(1, 25)],
        ),
        history_row(
            "North", "Cloud", 4, "Core", [305.0 - 10 * t for t in range(1, 25)]
        ),
        history_row("North", "Cloud", 5, "Core", [0.0] * 24),
        history_row("North", "Cloud", 6, "Core", [None, nan, inf, -inf] * 6),
        history_row("North", "Cloud", 7, "Core", [40.0] * 24),
        history_row("North", "Cloud", 8, "Core", duplicated_revenue),
        history_row("North", "Cloud", 8, "Core", duplicated_revenue),
        history_row(
            "North",
            "Cloud",
            8,
            "Core",
            sample_revenue(20),
            name="Acme, branch " + "é" * 3000,
            industry=None,
        ),
        history_row("North", "Cloud", 9, "Core", refunded_revenue),
        history_row(
            "North", "Cloud", 9, "Core", [-amount for amount in refunded_revenue]
        ),
        history_row("North", "Cloud", 10, "Core", [5.0, -5.0] * 12),
        history_row(
            "North",
            "Cloud",
            11,
            "Core",
            [*sample_revenue(50)[:9], 9000.0, *sample_revenue(50)[:14]],
        ),
        history_row("North", "Cloud", 12, "Core", [0.0] * 7 + sample_revenue(70)[:17]),
        history_row(
            "North",
            "Cloud",
            13,
            "Core",
            [0.0, 0.0, 120.0, 0.0, -30.0, 0.0, 0.0, 90.0] * 3,
        ),
        history_row(
            "North", "Cloud", None, "Core", [nan, inf, None, *sample_revenue(60)[:21]]
        ),
        history_row("North", "Cloud", None, None, sample_revenue(60), name=None),
        history_row("North", "Cloud", 14, "", sample_revenue(60), name=""),
        history_row(
            "North",
            "Cloud",
            14,
            'Rack 19", "wide"',
            sample_revenue(60),
            name="\N{GRINNING FACE} \\ Ltd",
        ),
        history_row(
            "North",
            "Cloud",
            14,
            "two\nlines\r\nor\rthree",
            sample_revenue(60),
            name="also\ntwo",
        ),
        history_row(
            "North", "Cloud", -14, "\N{NO-BREAK SPACE}CORE ", sample_revenue(60)
        ),
        history_row("North", "Cloud", 15, "ÉLAN", sample_revenue(60)),
        history_row("North", "Cloud", 15, " élan", sample_revenue(60)),
        history_row("North", "Cloud", 15, "null", sample_revenue(60)),
        history_row(" North", "Cloud", 1, "Core", sample_revenue(90)),
        history_row("", "#Cloud", 1, "Core", sample_revenue(90)),
        history_row(None, None, None, None, sample_revenue(90)),
        history_row(None, "Cloud", 1, "Core", sample_revenue(90)),
        history_row(
            "North", "Fading", 1, "Plus", [240.0 - 11 * t for t in range(1, 25)]
        ),
        history_row("North", "Unstarted", 1, "Plus", [0.0] * 24),
        history_row("South", "Cancelling", 1, "Plus", [3.0 * t for t in range(1, 25)]),
        history_row(
            "South", "Cancelling", 2, "Minus", [-3.0 * t for t in range(1, 25)]
        ),
        *(
            history_row("South", "Refunds", account_id, "Plus", sample_revenue(30))
            for account_id in range(3)
        ),
        *(
            history_row(
                "South",
                "Cloud",
                account_id,
                rng.choice(["Core", "Plus"]),
                sample_revenue(10 + account_id**2),
            )
            for account_id in range(30)
        ),
    ]


def fact_rows():
    rng = random.Random(11)
    rows = []
    for account_id, product_id, bu_region_id in [
        (1, 1, 1),
        (2, 1, 1),
        (None, 1, 1),
        (3, 2, 2),
        (3, 3, 2),
        (4, 4, 1),
        (5, 99, 1),
        (6, 1, 99),
        (7, 1, 3),
        (1, 1, 4),
        (8, 1, 5),
    ]:
        for offset in range(-2, 33):
            month = add_months(date(2016, 1, 1), offset)
            loaded_at = datetime.combine(
                add_months(month, rng.choice([1, 1, 1, 4])), datetime.min.time()
            )
            amount = rng.choice(
                [
                    None,
                    nan,
                    inf,
                    0.0,
                    -25.0,
                    *(round(rng.uniform(50, 400), 2) for _ in range(15)),
                ]
            )
            row = (
                account_id,
                product_id,
                bu_region_id,
                amount,
                month.replace(day=rng.choice([1, 1, 17])),
                loaded_at + timedelta(days=rng.randrange(12)),
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 2])
    rows.append((9, 1, 1, 70.0, date(2019, 3, 1), datetime(2019, 4, 1)))
    rows.append((10, 1, 1, 55.0, date(2018, 3, 1), datetime(2018, 4, 1)))
    rows.append((11, 1, 1, 35.0, date(2017, 12, 1), datetime(2018, 1, 10)))
    rng.shuffle(rows)
    return rows


def revenue_sheet_rows():
    valid_csv = (
        f"{HEADER},Rev_2017_11,Rev_2017_12\n"
        "North,1,Acme,Retail,Small,Core,Cloud,10,20.5\n"
        "South,3,Bolt,,Large,Plus,Cloud,,-4\n"
    )
    malformed_csv = "\r\n".join(
        [
            f"{BOM}",
            'BU,Product,"Region",Account_Size,Industry,Account_Name,Master_Account_Id,Rev_2017_12,Rev_2018_1',
            'Cloud,Core,North,,Media,"Acme, ""new"" name",001,"7.25",0',
            "Cloud,Core,North,,,,1,1,1",
            "",
            'Cloud,Core,North,Small,Retail,"cut off',
            'Cloud,Core,North,Small,Retail,mid"quote,1,1,1',
            'Cloud,Core,North,Small,Retail,"after"quote,1,1,1',
            "Cloud,Core,North,Small,Retail,Short,1,1",
            "Cloud,Core,North,Small,Retail,Long,1,1,1,1",
            "Cloud,Plus,North,Small,Retail,Acme,TBD,n/a,1",
            "Cloud,Core,North,Small,Retail,Acme,1234567890123456789,1,1",
            'Cloud,Core,North,Small,Retail,Acme,2,"1,204.50",1',
            "Cloud,Core,North,Small,Retail,Acme,2,1e3,1",
            "Cloud,Core,North,Small,Retail,Acme,2, 1,1",
            "Cloud,Core,North,Small,Retail,Acme,2,1,1\r",
            "Cloud,core,North,Small,Retail, Spaced ,20,1,1",
            "Fading,Plus,South,Small,Retail,Acme,21,1,1",
            " ",
            f'Cloud,Core,North,Small,Retail,"{'x,""' * 5000}",22,3,4',
        ]
    )
    large_csv = f"{HEADER},Rev_2018_07\n" + "".join(
        f"South,{i % 7},Name {i},,,Core,Cloud,{i if i % 97 else 'x'}\n"
        for i in range(700)
    )
    csv_texts = [
        valid_csv,
        malformed_csv,
        valid_csv,
        "",
        f"{BOM}\r\n\n",
        HEADER.replace("BU", "Unit")
        + ",Rev_2017_12\nNorth,1,Acme,Retail,Small,Core,Cloud,1",
        f"\n{HEADER},Rev_2017_13\nNorth,1,Acme,Retail,Small,Core,Cloud,1",
        f'"{HEADER},Rev_2017_12',
        f"{HEADER},Rev_2017_12",
        valid_csv.replace("20.5", "99").replace("Acme", "Older name"),
        large_csv,
        "",
    ]
    days = [5, 5, 6, 1, 1, 1, 1, 1, 1, 2, 9, 9]
    return [
        (sheet_id, f"office/{sheet_id % 3}.csv", datetime(2018, 1, day), text)
        for sheet_id, (day, text) in enumerate(zip(days, csv_texts), 1)
    ]


def goal_sheet_rows():
    csv_texts = [
        f'{BOM}{GOAL_HEADER}\r\nNorth,Cloud,"1000"\r\nNorth,Cloud,"91000.50"\r\n\r\nSouth,Cloud,"1,5"\r\n,Cloud,4',
        f'{GOAL_HEADER}\nSouth,Cloud,7\n"East, far",Cloud,-12.50\nnorth,cloud,open\nSouth,Cloud\n',
        f"{GOAL_HEADER}\nSouth,Cloud,88000\n",
        f"{GOAL_HEADER}\nNorth,Cloud,5\n",
        "Region,BU,Headcount\nNorth,Cloud,3",
        "",
    ]
    return [
        (sheet_id, "goals.csv", datetime(2017, 12, day), text)
        for sheet_id, (day, text) in enumerate(zip([9, 4, 4, 1, 20, 21], csv_texts), 1)
    ]


def build_edge_case_tables():
    earlier_ts = datetime(2018, 2, 1)
    later_ts = datetime(2018, 3, 1)
    return {
        "account_historical_revenue": history_rows(),
        "revenue_facts": fact_rows(),
        "revenue_sheets": revenue_sheet_rows(),
        "goal_sheets": goal_sheet_rows(),
        "total_number": [
            ("North", "Cloud", 1000.0),
            ("North", "Cloud", 9000.01),
            ("North", "Cloud", inf),
            ("North", "Cloud", nan),
            ("South", "Cloud", 250000.0),
            ("South", "Cloud", 250000.0),
            ("North", "Fading", 500.0),
            ("North", "Unstarted", 500.0),
            ("South", "Cancelling", 700.0),
            ("South", "Refunds", -333.33),
            (None, "Cloud", 123.45),
            (None, None, None),
            ("West", "Cloud", 1.0),
        ],
        "goal_revisions": [
            (3, "North", "Cloud", 12000.0, later_ts),
            (1, "South", "Cloud", 1.0, earlier_ts),
            (4, None, "Cloud", nan, later_ts),
            (2, "North", "Cloud", 11000.0, later_ts),
            (5, "South", "Cloud", 250000.0, later_ts),
            (6, "South", "Refunds", None, earlier_ts),
            (7, "West", "Cloud", 5.0, earlier_ts),
            (3, "North", "Cloud", 12000.0, later_ts),
            (8, "North", "Cloud", 1.0, earlier_ts),
            (9, " North", "Cloud", 77.0, earlier_ts),
        ],
        "dim_product": [(1, "Core"), (2, "Plus"), (3, "Plus"), (4, None), (9, "core ")],
        "dim_bu": [(1, "Cloud"), (2, "Fading")],
        "dim_region": [(1, "North"), (2, "South"), (3, None), (4, "Norvessa")],
        "dim_bu_region": [
            (1, 1, 1),
            (2, 1, 2),
            (3, 1, 2),
            (4, 1, 3),
            (5, 1, 4),
            (6, 2, 1),
            (7, None, 1),
        ],
        "region": [(0, "EAST"), (1, None)],
        "nation": [(0, 0), (1, 1), (2, 9)],
        "customer": [
            (1, 0, "RETAIL"),
            (2, 0, "RETAIL"),
            (3, 1, None),
            (4, 2, "RETAIL"),
        ],
        "part": [(1, "STEEL"), (2, None)],
        "orders": [
            (1, 1, date(2000, 11, 30)),
            (2, 2, date(1995, 1, 1)),
            (3, 3, date(2000, 12, 31)),
            (4, 4, date(2000, 1, 1)),
            (5, 1, None),
        ],
        "lineitem": [
            (1, 1, 100.0, 0.1),
            (1, 1, 100.0, 0.1),
            (1, 2, nan, 0.0),
            (2, 1, 50.0, 0.0),
            (3, 2, 80.0, 0.5),
            (3, 2, 80.0, None),
            (4, 1, 5.0, 0.0),
            (5, 1, 5.0, 0.0),
            (9, 1, 5.0, 0.0),
        ],
    }


def write_edge_case_tables(output_dir):
    for table_name, rows in build_edge_case_tables().items():
        write_table(output_dir, table_name, rows)
    return str(output_dir)
