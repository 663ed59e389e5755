"""Generators for a small test warehouse in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupt files and malformed JSON. Values are drawn
from low-cardinality sets so that ties, duplicates and key collisions are common.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blockreach.model import AVAILABILITY_COLUMNS, TECHNOLOGIES
from blockreach.sources.warehouse import SCHEMAS
from tests.builders import (
    CENSUS_SCHEMA,
    NEW_YEAR,
    make_census_block,
    make_change,
    make_csv,
    multipolygon,
    make_offer,
    polygon,
    provider_list,
    make_shapefile,
    square,
    tier,
    make_zip,
)

STATES = [
    ("02", "AB", "Alpha"),
    ("04", "AY", "St._Beta_Isles"),
    ("05", "AD", "Gamma"),
    ("30", "LO", "Delta"),
]
STATES += [("46", "TH", "Epsilon"), ("99", "ZZ", "Trial")]

_PROVIDERS = ["9", "10", "011", "700", "701", "702", "", *map(str, range(800, 812))]
_BRANDS = [
    "Acme",
    "acme",
    "Acme ",
    "A  cme",
    'Say "hi", Inc.',
    "Ünï/通信",
    "\U0001f4e1 Dish",
    "Ａ",
    "a\\b\t",
    "",
]
_SPEEDS = [
    (100, 20),
    (100, 19),
    (99, 21),
    (25, 3),
    (25, 2),
    (24, 4),
    (1000, 10),
    (400, 100),
    (1000, 1000),
    (0, 0),
]
_EXTREME_SPEEDS = [
    (-1, 5),
    (900_000, 20),
    (2**63 - 1, 2**63 - 1),
    (2**63 - 1, 2**63 - 2),
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_CELL_SIZE = 1 / 64


def _generate_census_blocks(rng: random.Random) -> list[dict]:
    """Generate adjacent grids of blocks, one per state, plus blocks with edge-case geometries."""
    blocks = []
    for state_index, state in enumerate(["02", "04", "30", "46", "77", "99"]):
        for block_index in range(24):
            lon, lat = (
                -90 + (state_index * 4 + block_index % 4) * _CELL_SIZE,
                29 + block_index // 4 * _CELL_SIZE * 2,
            )
            ring = [(x, lat + 2 * (y - lat)) for x, y in square(lon, lat, _CELL_SIZE)]
            attributes = {
                "ur20": rng.choice(["U", "R", "u", None]),
                "aland20": rng.choice([0, 5_000, 90_000, None]),
                "pop20": rng.choice([0, 3, 40, None]),
                "intptlat20": rng.choice(
                    [f"{lat:+.7f}"] * 12 + [None, "north", "+95.0", "NaN"]
                ),
                "intptlon20": f"{lon + rng.random() * _CELL_SIZE:+012.7f}",
            }
            geoid = f"{state}00{block_index // 12}00010{block_index // 8}{1 + block_index % 2}{block_index:03d}"
            blocks.append(
                make_census_block(
                    geoid,
                    rng.choice([None, -1, 0, 1, 2, 9, 60]),
                    polygon(ring),
                    **attributes,
                )
            )
    shared_wkb = blocks[0]["geometry_wkb"]
    edge_case_shapes = [
        None,
        b"",
        shared_wkb[:-5],
        b"\x01\x01\x00\x00\x00" + bytes(16),
        shared_wkb,
        shared_wkb,
        polygon(square(-86, 26, 3), square(-85, 27)[::-1]),
        polygon([(-85, 27), *square(-85, 27)], order=">"),
        multipolygon(polygon(square(-83, 26, 3)), polygon(square(0, 0))),
        polygon([(-0.0, 0), (-1, 0), (-1, 1), (-0.0, 1), (-0.0, 0)]),
    ]
    return blocks + [
        make_census_block(f"0500100020{n // 3}1{n:03d}", 4, shape)
        for n, shape in enumerate(edge_case_shapes)
    ]


def _generate_offer_fields(rng: random.Random, geoids: list[str]) -> dict:
    block = geoids[0] if rng.random() < 1 / 3 else rng.choice(geoids)
    return {
        "block": rng.choice([block] * 20 + [block.lstrip("0"), block + "0", "", None]),
        "location": rng.choice(
            ["9", "10", "010", "", *[f"{block[:2]}{block[-2:]}{n}" for n in range(12)]]
        ),
        "speed": rng.choice(_SPEEDS * 9 + _EXTREME_SPEEDS + [(None, 5), (5, None)]),
        "technology": rng.choice([tech.code for tech in TECHNOLOGIES] * 4 + [99, None]),
        "category": rng.choice([*"RBX" * 12, "r", " X", None]),
        "latency": rng.choice([1] * 20 + [0, 0, 0, 2, -1, None]),
        "provider": rng.choice(_PROVIDERS * 2 + [None]),
        "brand": rng.choice(_BRANDS * 4 + [None]),
    }


def _release(rng: random.Random, offer_fields: list[dict]) -> list[dict]:
    rows = [make_offer(**fields) for fields in offer_fields]
    for row in rows:
        row |= {
            "frn": rng.choice([None, f"00{row['provider_id']}"]),
            "h3_res8_id": rng.choice(["a", "B", None]),
        }
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_changes(
    rng: random.Random, offer_fields: list[dict], geoids: list[str]
) -> list[dict]:
    rows = []
    for change_id in range(900):
        fields = dict(
            offer_fields[0] if change_id % 3 == 0 else rng.choice(offer_fields[:500]),
            speed=rng.choice(_SPEEDS),
        )
        if rng.random() < 0.2:
            fields["block"] = rng.choice(geoids)
        change_type = rng.choice(["upsert", "upsert", "withdraw", "Upsert"])
        rows.append(
            make_change(
                change_id,
                change_type,
                rng.randrange(90) / 2,
                rng.choice([0, 0, 7, 7.001, 30]),
                **fields,
            )
        )
    return rows + rng.sample(rows, 60)


def _generate_provider_lists(rng: random.Random) -> list[dict]:
    rows = [
        {
            "list_vintage": "J24",
            "list_suffix": suffix,
            "frn": rng.choice([None] * 30 + ["009", "00700"]),
            "provider_id": rng.choice([*_PROVIDERS, None, "unseen"]),
            "holding_company": rng.choice(
                ["Big Co", "big co", "Unknown", None, *map("Owner {}".format, range(9))]
            ),
        }
        for suffix in [
            "30nov2024",
            "04feb2025",
            "31feb2025",
            "05MAR2025",
            "2024_draft",
            "01jan2023",
        ]
        * 16
    ]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def _generate_technology_value(rng: random.Random) -> dict:
    def generate_tier() -> dict:
        speed = rng.choice(
            _SPEEDS + [("12.5", 20), (None, 100), ("fast", None), ("0400", "100")]
        )
        location_ids = rng.choice(["9,10,9", "10", "", ",11,, 12", "3,2,1", None])
        return tier(*speed, rng.choice([1, 1, 1, 0, 2, None]), location_ids)

    def generate_brand_entry() -> dict:
        fields = {"Holding_Company": rng.choice(["Big Co", "Öther/Co"])}
        fields |= {
            category: [generate_tier() for _ in range(rng.randrange(4))]
            for category in "RBX"
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    return {
        brand: generate_brand_entry() for brand in rng.sample(_BRANDS, rng.randrange(5))
    }


def _generate_summaries(rng: random.Random, geoids: list[str]) -> list[dict]:
    def generate_json() -> str | None:
        valid_json = json.dumps(
            _generate_technology_value(rng),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        return rng.choice(
            [valid_json] * 12
            + [
                None,
                None,
                valid_json[:-1],
                valid_json + "}",
                valid_json + " x",
                "",
                "[]",
                "null",
            ]
        )

    rows = [
        {
            "block_geoid": rng.choice(geoids[:12]),
            "source_file": rng.choice(["a.json", "b.json", None]),
        }
        | {technology.column: generate_json() for technology in TECHNOLOGIES}
        for _ in range(40)
    ]
    rows += [
        rows[3],
        {"block_geoid": geoids[20]},
        {"block_geoid": geoids[21], "fiber": "{}"},
    ]
    return [row | {"summary_id": summary_id} for summary_id, row in enumerate(rows)]


def _generate_layer_files(rng: random.Random, geoids: list[str]) -> list[dict]:
    geometries = [
        None,
        {
            "type": "Polygon",
            "coordinates": [square(-71.5, 41.25, 3), square(-71, 42)[::-1]],
        },
        {
            "coordinates": [[square(1e-5, 0.1)], [square(-170.123456789012, 5)]],
            "type": "MultiPolygon",
        },
    ]

    def generate_layer(num_features: int, **json_options) -> str:
        features = [
            {
                "geometry": rng.choice(geometries),
                "properties": {
                    tech.name: rng.choice([None, _generate_technology_value(rng)])
                    for tech in TECHNOLOGIES
                }
                | rng.choice(
                    [
                        {},
                        {"HOUSING20": None},
                        {"HOUSING20": 7, "note": '"features": [}'},
                    ]
                ),
                "id": rng.choice(geoids[:5]),
                "type": "Feature",
            }
            for _ in range(num_features)
        ]
        return json.dumps(
            {"features": features, "type": "FeatureCollection"}, **json_options
        )

    texts = [
        generate_layer(9),
        generate_layer(5, indent=2, ensure_ascii=False),
        generate_layer(0),
        generate_layer(4)[:-1],
        generate_layer(2) + "]",
        "",
    ]
    texts += [
        '{"type": "FeatureCollection"}',
        '{"features": null}',
        f"[{generate_layer(1)}]",
    ]
    return [
        {"file_path": f"set {n}+/x.geojson/02_AB_BB.geojson", "file_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_lake_files(rng: random.Random, census_blocks: list[dict]) -> list[dict]:
    def generate_csv(num_offers: int = 60, **csv_options) -> bytes:
        geoids = [block["geoid20"] for block in census_blocks[:30]]
        return make_csv(
            _release(
                rng, [_generate_offer_fields(rng, geoids) for _ in range(num_offers)]
            ),
            **csv_options,
        )

    def make_block_files(start: int, stem: str) -> dict[str, bytes]:
        nested_rings = [
            square(2, 2, 5)[::-1],
            square(20, 0),
            square(4, 4)[::-1],
            square(0, 0, 9),
            square(3, 3, 3),
        ]
        shapes = [
            [],
            [square(0, 0)],
            nested_rings,
            [square(1, 1)[::-1], square(0, 0, 3)],
            [square(0, 0), square(1, 1)],
        ]
        return make_shapefile(list(zip(census_blocks[start:], shapes * 2)), stem)

    def make_path(base: str, state_index: int, name: str) -> str:
        fips = STATES[state_index][0]
        folder = "_".join(STATES[state_index])
        if name.startswith("tabblock"):
            return f"{base}/USA_Census/{folder}/tl_{fips}_{name}"
        return f"{base}/USA_FCC-bdc/{folder}/bdc_{fips}_{name.replace('.', '_fixed_broadband.', 1)}"

    valid_line = make_csv([make_offer(block=census_blocks[1]["geoid20"])]).splitlines()[
        1
    ]
    malformed_lines = [
        valid_line + b",extra",
        valid_line.partition(b",")[2],
        b"",
        b" ",
        b'1,"open quote' + valid_line[14:],
    ]
    malformed_lines += [
        valid_line.replace(b",100,20,", speeds)
        for speeds in (b",12.5,20,", b",+5,20,", b", 5,20,")
    ]
    malformed_lines += [
        valid_line.replace(b",20,", b",9223372036854775808,"),
        valid_line.replace(b"Acme", b'""'),
    ]
    copper_csv = generate_csv()
    provider_list_prefix = "USA_FCC-bdc/resources/bdc_us_provider_list"
    archive = make_zip({"a.csv": copper_csv})
    providers_csv = provider_list(
        ("9", "First"),
        ("10", "Big, Co"),
        ("9", "Last"),
        ("700", "Gone"),
        ("700", ""),
        ("", "X"),
    )
    files = {
        f"a b+[1]/{provider_list_prefix}_J24_30nov2024.zip": make_zip(
            {"list.csv": providers_csv}
        ),
        f"a b+[1]/{provider_list_prefix}_D24_04feb2025.csv": b"\xef\xbb\xbf"
        + provider_list(("9", "Newest"), ("011", "Zero")),
        f"a b+[1]/{provider_list_prefix}_K24_04feb2025.csv": provider_list(
            ("9", "Loses the tie")
        ),
        make_path("a b+[1]", 0, "Copper.csv"): copper_csv,
        make_path("a b+[1]", 0, "Copper.zip"): make_zip(
            {"notes.txt": b"", "in/copper.csv": copper_csv}
        ),
        make_path("a b+[1]", 0, "Copper.csv.bak"): copper_csv,
        make_path("a b+[1]", 0, "Cable.csv"): b"\xef\xbb\xbf"
        + generate_csv(columns=sorted(AVAILABILITY_COLUMNS), newline="\r\n"),
        make_path("a b+[1]", 0, "Other.csv"): generate_csv()
        + b"\n".join(malformed_lines)
        + b"\n"
        + generate_csv(3).rstrip(),
        make_path("a b+[1]", 0, "GSOSatellite.csv"): generate_csv(0),
        make_path("a b+[1]", 0, "NGSOSatellite.csv"): b"",
        make_path("a b+[1]", 0, "Pigeon.csv"): generate_csv(),
        **make_block_files(0, make_path("a b+[1]", 0, "tabblock20")),
        make_path("a b+[1]", 0, "tabblock20.zip"): make_zip(
            make_block_files(12, "outdated")
        ),
        make_path("a b+[1]", 0, "tabblock20.shp.xml"): b"<metadata/>",
        make_path("a b+[1]", 1, "Cable.zip"): make_zip(
            {
                "c.csv": b"\xef\xbb\xbf"
                + generate_csv(newline="\r\n")
                + malformed_lines[0]
            }
        ),
        make_path("a b+[1]", 1, "tabblock20.zip"): make_zip(
            make_block_files(22, "blocks")
        ),
        make_path("a b+[1]", 2, "Cable.csv"): generate_csv(),
        make_path("a b+[1]", 2, "Copper.zip"): b"",
        make_path("a b+[1]", 2, "Other.zip"): make_zip(
            {"a.csv": copper_csv, "b.csv": copper_csv}
        ),
        make_path("a b+[1]", 2, "GSOSatellite.zip"): make_zip({"a.txt": copper_csv}),
        make_path("a b+[1]", 2, "NGSOSatellite.zip"): archive[:99]
        + b"flaw"
        + archive[103:],
        make_path("a b+[1]", 2, "tabblock20.zip"): make_zip(
            make_block_files(0, "blocks")
        ),
        make_path("a b+[1]", 3, "Cable.csv"): generate_csv(),
        make_path("a b+[1]", 4, "tabblock20.zip"): make_zip(
            make_block_files(0, "blocks")
        ),
        make_path("a b+[1]", 5, "Cable.csv"): generate_csv(),
        make_path("a b+[1]", 5, "tabblock20.zip"): make_zip(
            make_block_files(0, "blocks")
        ),
        f"second/{provider_list_prefix}_J24_draft.csv": provider_list(
            ("10", "Second Co")
        ),
        f"second/{provider_list_prefix}_J24_01jan2024.zip": b"not an archive",
        make_path("second", 0, "Cable.csv"): generate_csv(),
        make_path("second", 0, "tabblock20.zip"): make_zip(
            make_block_files(0, "blocks")
        ),
        make_path("second", 1, "Cable.csv"): generate_csv(),
        **{
            name: data[:-20]
            for name, data in make_block_files(
                0, make_path("second", 1, "tabblock20")
            ).items()
        },
        make_path("second", 3, "tabblock20.shp"): make_block_files(0, "alone")[
            "alone.shp"
        ],
        make_path("second/old", 2, "Cable.csv"): generate_csv(),
        make_path("unlisted", 0, "Cable.csv"): generate_csv(),
        make_path("unlisted", 0, "tabblock20.zip"): make_zip(
            make_block_files(0, "blocks")
        ),
        "stray/readme.txt": b"nothing here",
    }
    return [
        {"file_path": path, "modified_at": NEW_YEAR, "file_bytes": data}
        for path, data in files.items()
    ]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    columns = (
        column.split() for column in SCHEMAS.get(table_name, CENSUS_SCHEMA).split(",")
    )
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(data_type, data_type))
            for column, data_type in columns
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_warehouse(output_dir: Path, seed: int = 7, empty: bool = False) -> str:
    """Write all tables to ``output_dir``. If ``empty``, only the state and technology lookup tables have rows."""
    rng = random.Random(seed)
    census_blocks = _generate_census_blocks(rng)
    geoids = [
        block["geoid20"]
        for block in census_blocks
        if block is census_blocks[0] or rng.random() < 0.6
    ]
    offer_fields = [{}, *(_generate_offer_fields(rng, geoids) for _ in range(1_500))]
    prior_fields = [
        dict(fields, speed=rng.choice([fields["speed"], *_SPEEDS[:2]]))
        for fields in offer_fields[500:]
    ]
    tables = {
        "availability": _release(rng, offer_fields),
        "availability_prior": _release(
            rng,
            prior_fields + [_generate_offer_fields(rng, geoids) for _ in range(400)],
        ),
        "availability_changes": _generate_changes(rng, offer_fields, geoids),
        "census_blocks": census_blocks,
        "provider_lists": _generate_provider_lists(rng),
        "stored_summaries": _generate_summaries(rng, geoids),
        "layer_files": _generate_layer_files(rng, geoids),
        "lake_files": _generate_lake_files(rng, census_blocks),
    }
    for name, rows in tables.items():
        write_rows(
            output_dir / f"{name}.parquet",
            name,
            [] if empty else rng.sample(rows, len(rows)),
        )
    states = [
        dict(zip(("state_fips", "state_abbr", "state_name"), state))
        for state in reversed(STATES)
    ]
    technologies = [
        {
            "technology": t.code,
            "tech_name": t.name,
            "eligible": t.eligible,
            "tech_order": n,
            "file_token": t.file_token,
        }
        for n, t in enumerate(TECHNOLOGIES, 1)
    ]
    write_rows(output_dir / "state_codes.parquet", "state_codes", states)
    write_rows(
        output_dir / "technology_codes.parquet", "technology_codes", technologies[::-1]
    )
    return str(output_dir)
