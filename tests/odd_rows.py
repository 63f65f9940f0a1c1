"""Small synthetic tables, deliberately corrupted to contain far more bad data than any real feed."""

from __future__ import annotations

import datetime
import json
import math
import random

from quayside.schemas import DAILY_VALUES, FOODS

START = datetime.datetime(2024, 3, 1)
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)

ROOMS = (
    ["hall"] * 8
    + ["lab"] * 3
    + [
        "Lab",
        "lab ",
        None,
        "",
        "NA",
        'a "b", c',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "実験室",
    ]
)
FLAGS = ["In"] * 6 + ["in", "IN", "Out", "Out", "out", "OUT", " In", "inside", "", None]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "-inf",
    "1e999",
    "21,5",
    "21f",
    "0x1F",
    "1_000",
    "٢١",
    ".",
    "+",
    "1.2.3",
    "21\n",
    " 21 ",
    f"{NO_BREAK_SPACE}-3{WIDE_SPACE}",
    ".5",
    "7.",
    "+2.1e1",
    "-0",
    "-18.5",
    "007",
    "255",
    "2147483647.5",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "30-02-2024 10:00",
    "29-2-2024 0:00",
    "29-2-2023 1:00",
    "10-3-2024 2:30",
    "1-3-2024 24:00",
    "1-3-2024 8:5",
    " 1-3-2024 8:05",
    "1-3-2024 8:05\n",
    "3-14-2024 9:00",
    "2024-03-05 07:00:09",
    "2024-3-5 07:00:09",
    "5-3-2024",
    "01-01-2000 00:00",
    "1-1-0000 0:00",
    "1-3-24 8:00",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-05 00:00",
    "2024-03-05\n",
    "0000-01-01",
    "NaT",
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, -2.0, 0.0, 9000.0]
PET_NAMES = (
    ["Rex"] * 12
    + ["rex", " Rex", "", " ", "Ünal", "ünal", "😺", "ﬁdo"]
    + [f"Pet {n}" for n in range(40)]
)
FOOD_LISTS = [
    None,
    [],
    [None],
    [""],
    ["kale"],
    ["Kale ", "kale", "figs"],
    ["figs", "kale"],
    ["<b>any</b>", "pâté", None],
]
FOOD_NAMES = (
    ["Oat Bar"] * 8
    + [
        "oat  bar",
        "Oat Bars",
        "Oat Bat",
        "Oat Bats",
        "Boat Bar",
        "Oat Bra",
        "",
        " ",
        "a",
        "b",
        "ab",
        "ba",
        "Pâté",
        "Pate",
        "Paté",
        "😺 Chow",
        "😸 Chow",
        "Chow",
    ]
    + [f"Soup {n}" for n in range(95, 125)]
)
MANUFACTURERS = ["Acme"] * 4 + [" ACME", "Acne", ""]

EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"pets"',
    '"open',
    "[]",
    '[{"name": "Bare"}]',
    "{}",
    '{"pets": null}',
    '{"pets": []}',
    '{"pets": {}}',
    '{"pets": "[{\\"name\\": \\"Quoted\\"}]"}',
    '{"Pets": [{"name": "Upper"}]}',
    '{"pets": [{"name": "Cut"',
    '{"pets": [{"name": "Tail"}]} x',
    '{"pets": [{"name": "Twice"}]}{"pets": []}',
    '{"pets": []}, "end"]',
    '{"pets": [{"name": "Comma"},]}',
    "{'pets': [{'name': 'Single'}]}",
    '{"pets": [{"name": "Tab\t"}]}',
    '{"pets": [{"name": "Escape\\x"}]}',
    BYTE_ORDER_MARK + '{"pets": []}',
    '{"pets": [{"name": "Mixed"}, 3, null, [], "{\\"name\\": \\"Spelled\\"}"]}',
    '{"pets": [{"name": "Named"}, {}]}',
    '{"pets": [{"name": null, "species": "Cat"}]}',
    '{"pets": [], "pets": [{"name": "Second"}]}',
    '{"x": {"pets": [{"name": "Deep"}]}, "y": "\\\\"}',
    ' \n{"p\\u0065ts": [{"n\\u0061me": "~Tilde \\"\\ud83d\\ude3a\\"\\\\", "~name": 1, "": ""}]}\n',
    '{"pets": [{"name": 1, "name": "Last", "favFoods": [1], "favFoods": null, "photo": "a", "photo": {"k": 1}, '
    '"photo": false}]}',
    '{"pets": [{"name": 12, "species": true, "photo": 1.5, "favFoods": [2, false, null, "null", "[]"]}]}',
]
EDGE_CASE_XML = [
    None,
    "",
    "text",
    "<nutrition/>",
    "<nutrition><food>",
    "<nutrition>salt & pepper</nutrition>",
    "<a/><b/>",
    "<food><name>Root</name></food>",
    "<nutrition><!-- <food><name>Hidden</name></food> --><Food/></nutrition>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><other><food><name>Pâté</name></food></other>',
    "<nutrition><food><name> A<!-- c -->B <i>x</i>C</name><name>Second</name><food><name><![CDATA[<In>]]>&amp;&#233;"
    "</name></food></food></nutrition>",
    "<nutrition><food><vitamins><c>1</c></vitamins><vitamins><a>2</a></vitamins>"
    "<x><mfr>Deep</mfr></x></food></nutrition>",
    '<nutrition><old><daily-values><carb units="g">1</carb></daily-values></old></nutrition>',
    '<nutrition><daily-values/><daily-values><carb units="g">2</carb></daily-values></nutrition>',
]
CSV_HEADER = "id,room_id/id,noted_date,temp,out/in"
RAW_CSV = [
    "r01,lab,01-03-2024 08:00,10,In",
    "r02,lab,01-03-2024 09:00,20,in",
    "r03,lab,09-03-2024 08:00,22,IN",
    "r04,lab,10-03-2024 08:00,24,In",
    "r05,lab,14-03-2024 08:00,24,In",
    "r06,lab,15-03-2024 08:00,50,In",
    "r07,lab,15-03-2024 09:00,99,Out",
    'r08,lab,15-03-2024 10:00,21," In"',
    "r09,lab,not a date,21,In",
    "r10,lab,15-03-2024 11:00,warm,In",
    "r11,lab,15-03-2024 12:00,NaN,In",
    "r12,lab,15-03-2024 13:00,21,",
]
EDGE_CASE_CSV = [
    None,
    "",
    "\n",
    CSV_HEADER,
    f"{BYTE_ORDER_MARK}{CSV_HEADER}\r\nc1,a,2024-03-01,1,In",
    f"\n{CSV_HEADER}\nc2,a,2024-03-01,1,In\n",
    f"{CSV_HEADER}\nc3,a,2024-03-01,1,In\n\n",
    f"{CSV_HEADER}\nc4,a\n",
    f"{CSV_HEADER}\nc5,a,2024-03-01,1,In,\n",
    f'{CSV_HEADER}\nc6,"open,2024-03-01,1,In\n',
    f'{CSV_HEADER}\nc7,a"b,2024-03-01,1,In\n',
    f'{CSV_HEADER}\nc8,"a"b,,1,In\n',
    f'{CSV_HEADER}\nc9, "a",,1,In\n',
    f'{CSV_HEADER}\n"","",,,""\n',
    f"{CSV_HEADER}\n,,,,\n",
    f'{CSV_HEADER}\n""\n',
    f'{CSV_HEADER}\nc10,a,"",1,In\n',
    f"{CSV_HEADER}\nc11,a,2024-03-01,21.0,In\n",
    f"{CSV_HEADER}\nc12,NA,2024-03-01,NA,In\n",
    f'{BYTE_ORDER_MARK}"temp",id,id,"out/in",x,noted_date,room_id/id\n1,c13,c14,In,,2024-03-01,"""""",\n',
    '"temp",id,id,"out/in",x,noted_date,room_id/id\n1,c15,c16,"null",,2024-03-01,""""""\n',
    "ID,Room\nc17,a\\,2024-03-01, +7 ,In\n",
    'id,"room\nc18,a,2024-03-01,1,In\n',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a snapshot."""
    rng = _RandomDataGenerator(seed)
    stored_ids = sorted({rng.reading_id() for _ in range(330)} - {None})
    stored_food_keys = sorted(
        {(rng.choice(FOOD_NAMES), rng.choice(MANUFACTURERS)) for _ in range(120)}
    )
    return {
        "raw_readings": [
            {
                "line_id": 7 * n - 70,
                "received_at": _days_after_start(n // 50),
                **rng.raw_reading(n // 50),
            }
            for n in range(900)
        ],
        "export_rows": [
            {"line_id": 3 * n, **rng.export_row(n // 45)} for n in range(315)
        ],
        "stored_readings": [
            {"id": reading_id, **rng.stored_reading()} for reading_id in stored_ids
        ],
        "csv_files": rng.files(
            "file_id", EDGE_CASE_CSV + [rng.csv_body() for _ in range(15)]
        ),
        "pet_docs": rng.files(
            "doc_id", EDGE_CASE_JSON + [rng.json_body() for _ in range(20)]
        ),
        "nutrition_docs": rng.files(
            "doc_id", EDGE_CASE_XML + [rng.xml_body() for _ in range(25)]
        ),
        "pet_batches": [
            {
                "record_id": n,
                "batch_time": rng.day(40),
                **rng.pet(rng.mostly(rng.choice(PET_NAMES), [None], 0.02)),
            }
            for n in range(250)
        ],
        "stored_pets": [
            {"pet_id": 5 * n + 1, "loaded_at": rng.day(9), **rng.pet(name)}
            for n, name in enumerate(sorted(set(PET_NAMES[:40])))
        ],
        "food_batches": [
            {
                "record_id": n,
                "batch_time": rng.day(30),
                **rng.food(rng.choice(FOOD_NAMES), rng.choice(MANUFACTURERS)),
            }
            for n in range(250)
        ],
        "stored_foods": [
            {"food_id": 1000 - 3 * n, "loaded_at": rng.day(20), **rng.food(*key)}
            for n, key in enumerate(stored_food_keys)
        ],
        "stored_daily_values": [
            {"daily_value_id": n, "loaded_at": START, **rng.daily_values()}
            for n in (9, 4)
        ],
    }


def generate_fuzzed_documents(seed: int, count: int) -> dict[str, list[dict]]:
    """Generate CSV, JSON and XML documents, each mutated at a few positions with syntax tokens of its format."""
    rng = _RandomDataGenerator(seed)
    formats = {
        "csv_files": (
            "file_id",
            rng.csv_body,
            ['"', '""', ",", "\n", "\r\n", "\r", " ", ""],
        ),
        "pet_docs": (
            "doc_id",
            rng.json_body,
            ['"', "\\", '\\"', "~", ",", ":", "[", "]", "{", "}", "null", "1", ""],
        ),
        "nutrition_docs": (
            "doc_id",
            rng.xml_body,
            ["<", "&", "&amp;", "<food/>", "<!-- -->", "<i/>", " ", ""],
        ),
    }

    def mutate(body: str, tokens: list[str]) -> str:
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset] + rng.choice(tokens) + body[offset + rng.randrange(2) :]
            )
        return body

    return {
        name: rng.files(
            id_column, [mutate(generate_body(), tokens) for _ in range(count)]
        )
        for name, (id_column, generate_body, tokens) in formats.items()
    }


def _days_after_start(days: int) -> datetime.datetime:
    return START + datetime.timedelta(days=days)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self, num_days: int) -> datetime.datetime:
        return _days_after_start(self.randrange(num_days))

    def reading_id(self) -> str | None:
        return self.mostly(
            f"r{self.randrange(500)}", ["r1"] * 12 + ["R1", "r1 ", "", "NA", None], 0.25
        )

    def raw_reading(self, day_offset: int) -> dict:
        date = _days_after_start(self.mostly(day_offset, range(day_offset + 1)))
        timestamp = f"{date.day}-{date.month:02}-2024 {self.randrange(24)}:{self.choice(['00', '30'])}"
        return {
            "id": self.reading_id(),
            "room_id": self.choice(ROOMS),
            "noted_date": self.mostly(timestamp, EDGE_CASE_TIMESTAMPS),
            "temp": self.mostly(
                f"{self.gauss(20, 3):.{self.randrange(3)}f}", EDGE_CASE_NUMBERS[:-1]
            ),
            "out_in": self.choice(FLAGS),
        }

    def export_row(self, export_index: int) -> dict:
        """Generate an export row. Export 1 is clean, 3 has no valid dates, and of the rest only 0 and 4 can be rejected."""
        row = {
            "export_id": 10 * export_index,
            "id": self.reading_id(),
            "room_id": self.choice(ROOMS),
            "noted_date": _days_after_start(2 * export_index + self.randrange(10))
            .date()
            .isoformat(),
            "temp": self.choice(["20", " +21 ", None]),
            "out_in": self.choice(FLAGS),
        }
        if export_index == 1:
            return {**row, "id": f"r{self.getrandbits(40)}"}
        row["noted_date"] = self.mostly(
            row["noted_date"], EDGE_CASE_DATES, 1 if export_index == 3 else 0.15
        )
        if export_index in (0, 4):
            return {**row, "temp": self.mostly("20", EDGE_CASE_NUMBERS, 0.6)}
        return {
            **row,
            "id": row["id"] or "r2",
            "temp": self.choice(["20", "20.5", "-0.5", "21.4", None]),
        }

    def stored_reading(self) -> dict:
        return {
            "room_id": self.choice(ROOMS),
            "noted_date": self.mostly(
                _days_after_start(self.randrange(-3, 24)).date(), [None], 0.05
            ),
            "temp": self.mostly(self.randrange(19, 23), [None, -18], 0.1),
            "out_in": self.choice(FLAGS),
        }

    def pet(self, name: str | None) -> dict:
        return {
            "name": name,
            "species": self.mostly("Dog", ["dog ", "Cat", "", None], 0.3),
            "birth_year": self.mostly(2019, [2020, None]),
            "photo": self.mostly(
                "placeholder.png", [None, "", *(f"{n}.jpg" for n in range(30))], 0.3
            ),
            "fav_foods": self.mostly(["kale"], FOOD_LISTS, 0.5),
        }

    def food(self, name: str, mfr: str) -> dict:
        generators = {
            "double": lambda: self.mostly(
                float(self.randrange(1, 6)), EDGE_CASE_AMOUNTS, 0.1
            ),
            "int": lambda: self.mostly(self.randrange(50, 53), [None, -1]),
            "string": lambda: self.mostly("g", [" G", "ml", "", None], 0.3),
        }
        return {
            "name": name,
            "mfr": mfr,
            **{column: generators[FOODS.columns[column]]() for column in FOODS.values},
        }

    def daily_values(self) -> dict:
        return {
            name: "g" if "units" in name else self.mostly(50.0, EDGE_CASE_AMOUNTS, 0.6)
            for name in DAILY_VALUES.values
        }

    def files(self, id_column: str, bodies: list[str | None]) -> list[dict]:
        bodies = (
            self.sample(bodies, len(bodies))
            + self.choices(bodies, k=6)
            + [bodies[-1]] * 14
        )
        return [
            {id_column: 11 * n, "received_at": self.day(30), "body": body}
            for n, body in enumerate(bodies)
        ]

    def csv_body(self) -> str:
        def format_field(text: str | None) -> str:
            is_unquoted = text and not set(text) & set(',"\r\n') and self.random() < 0.8
            return (
                ""
                if text is None
                else text if is_unquoted else '"' + text.replace('"', '""') + '"'
            )

        records = [
            [
                self.reading_id(),
                self.choice(ROOMS),
                self.mostly("2024-03-09", EDGE_CASE_DATES, 0.03),
                self.mostly("21", EDGE_CASE_NUMBERS, 0.05),
                self.choice(FLAGS),
            ]
            for _ in range(self.randrange(8))
        ]
        line_ending = self.choice(["\n", "\r\n"])
        lines = [
            CSV_HEADER,
            *(",".join(map(format_field, record)) for record in records),
        ]
        return line_ending.join(lines) + self.choice(["", line_ending])

    def json_body(self) -> str:
        def generate_pet() -> dict:
            fields = {
                "species": self.choice(["Dog", " cat", None]),
                "birthYear": self.choice(
                    [2019, -3, " 2019 ", 2019.0, True, None, "c. 2019", 2**31, [2019]]
                ),
                "birthyear": 1,
                "photo": self.choice(["a.jpg", "", None]),
                "favFoods": self.choice([*FOOD_LISTS, "kale", '["kale"]', {"a": "b"}]),
                "shelter": {"name": "Inner", "pets": []},
            }
            return {
                "name": self.choice(PET_NAMES),
                **dict(self.sample(sorted(fields.items()), self.randrange(7))),
            }

        document = {"pets": [generate_pet() for _ in range(self.randrange(1, 8))]}
        return json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def xml_body(self) -> str:
        def generate_number() -> str:
            return self.mostly(
                str(self.randrange(2)),
                [*EDGE_CASE_NUMBERS[1:], "nan", "-NAN", "+Infinity", "trace"],
                0.4,
            )

        def generate_amounts(tags: list[str]) -> str:
            units = ["", ' units="g"', " units=' mg '", ' units=""']
            return "".join(
                f"<{tag}{self.choice(units)}>{generate_number()}</{tag}>"
                for tag in self.choices(tags, k=len(tags))
            )

        def generate_food() -> str:
            children = [
                f"<name>{self.choice(FOOD_NAMES)}\n</name>",
                f"<mfr>{self.choice(MANUFACTURERS)}</mfr>",
                f'<calories total="{generate_number()}" fat="{generate_number()}"/>',
                generate_amounts(["serving", *nutrients]),
                f"<vitamins>{generate_amounts(['a', 'c'])}</vitamins>",
                f"<minerals>{generate_amounts(['ca', 'fe'])}</minerals>",
            ]
            template = self.choice(
                ["<food>{}</food>", "<shelf><food>{}</food></shelf>"]
            )
            return template.format("".join(self.sample(children, 5)))

        nutrients = [
            "total-fat",
            "saturated-fat",
            "cholesterol",
            "sodium",
            "carb",
            "fiber",
            "protein",
        ]
        header = self.mostly(
            f"<daily-values>{generate_amounts(nutrients)}</daily-values>", [""]
        )
        return f"<nutrition>{header}{''.join(generate_food() for _ in range(self.randrange(6)))}</nutrition>"
