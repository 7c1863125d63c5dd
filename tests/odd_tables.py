"""Generate a small racing history dataset that covers edge cases.

All data is synthetic, including the deliberately corrupted text.
"""

import random
from datetime import datetime, timedelta, timezone

from formbook.schemas import (
    HORSE,
    JOCKEY,
    JOCKEY_NAME,
    PAYOUT_AMOUNTS,
    RACE_KEY,
    TRAINER,
    TRAINER_NAME,
)

HOT_KEY_HORSE = "9999999999"
EDGE_CASE_NUMBERS = [
    *(None, "", "  ", "00", "1", " 02 ", "+3", "-1", "-0", "1 2", "+", "2147483648"),
    *("----", "12.5", "NaN", "０１", "中止", "\t1", "1\n", "\x7f4", "1e1"),
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        "   ",
        " padded  ",
        "wide　",
        "ガ",
        'say "when", now',
        "#first",
        "\\N",
    ),
    *(
        "two\nlines",
        "windows\r\nlines",
        "bare\rreturn",
        "back\\slash\\",
        '"',
        "O'Brien",
        "null",
    ),
]
EDGE_CASE_IDS = [None, "", "  ", "0000000000", "00000", "0 0", "it's"]
EDGE_CASE_RACE_KEYS = [
    ("2020", "0230", "05", "01"),
    ("2021", "105", "05", "01"),
    ("2021 ", "0301", "05", "01"),
    ("202", "10301", "05", "02"),
    ("2023x", "0301", "05", "01"),
    ("", "0301", "05", "01"),
    ("0000", "0101", "05", "01"),
    (None, "0301", "05", "01"),
    ("2022", None, "05", "01"),
    ("2022", "0301", None, "01"),
    ("2022", "0301", "05", None),
    # These two distinct keys concatenate to the same race ID.
    ("2022", "0402", "5", "101"),
    ("2022", "0402", "51", "01"),
]
_DAYS = [
    (str(year), month_day)
    for year in (2009, 2010, 2019, 2020, 2021, 2022, 2023, 2024)
    for month_day in ("0101", "0131", "0201", "0315")
]
_HORSES = [f"H{number:03d}" for number in range(70)]


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return rows for all six source tables, keyed by table name."""
    rng = random.Random(seed)
    keys = [
        (*day, course, f"0{n}")
        for day in _DAYS
        for course in ("05", "06")
        for n in (1, 2)
    ]
    keys += [(*day, "30", "101") for day in _DAYS[::3]] + EDGE_CASE_RACE_KEYS
    field_sizes = [1, 2, 3, 4, 45, 50] + [rng.randint(5, 12) for _ in keys[6:]]
    rng.shuffle(field_sizes)

    races, results, payouts = [], [], []
    for key_values, field_size in zip(keys, field_sizes):
        key = dict(zip(RACE_KEY, key_values))
        races.append(_build_race(rng, key, field_size))
        results += _build_runners(rng, key, field_size)
        payouts.append(_build_payout(rng, key))
    updates, ticks = _build_feeds(rng, results)
    results += [results[len(results) // 2]] * 80
    tables = {
        "races": races,
        "results": results,
        "payouts": payouts,
        "pedigree": _build_pedigree(rng),
    }
    tables = {name: _perturb_rows(rng, rows) for name, rows in tables.items()}
    return {**tables, "result_updates": updates, "odds_ticks": ticks}


def _build_race(rng: random.Random, key: dict, field_size: int) -> dict:
    return {
        **key,
        "kyori": rng.choice(
            ["1200"] * 4 + ["1400", "1401", "2000", "2001", "10000", "10001"]
        ),
        "track_code": rng.choice(["11"] * 5 + ["23", "24", "52"]),
        "babajotai_code_shiba": rng.choice("111112340"),
        "babajotai_code_dirt": rng.choice("112349"),
        "shusso_tosu": f"{field_size:02d}",
        "grade_code": rng.choice("A "),
    }


def _build_runners(rng: random.Random, key: dict, field_size: int) -> list[dict]:
    # Horses with lower IDs tend to finish ahead. This signal appears in form but not in the odds.
    horses = sorted(
        rng.sample(_HORSES, field_size), key=lambda horse: rng.gauss(int(horse[1:]), 12)
    )
    if field_size > 4:
        horses[rng.randrange(field_size)] = HOT_KEY_HORSE
    rows = []
    for place, horse in enumerate(horses, start=1):
        jockey = rng.choice(["00007"] * 4 + ["00011", "00012", "00013", "00014"])
        is_dead_heat = place > 1 and rng.random() < 0.06
        numeric_fields = {
            "wakuban": rng.randint(1, 8),
            "umaban": rng.randint(1, field_size),
            "barei": rng.randint(2, 7),
            "bataiju": rng.choice([460, 469, 470, 480, 490]),
            "kakutei_chakujun": place - is_dead_heat,
            "soha_time": rng.choice([590, 999, 1080, 1345]) + place,
            "kohan_3f": rng.randint(340, 350),
            "tansho_odds": rng.choice(
                [11, 22, 22, 35, 110, 110, 500, 9999, rng.randint(12, 900)]
            ),
            "tansho_ninkijun": (
                place if rng.random() < 0.85 else rng.randint(1, field_size)
            ),
            "corner_01_tsuka_juni": rng.choice([0, *range(1, field_size + 1)]),
            "corner_04_tsuka_juni": rng.randint(1, field_size),
        }
        trainer = rng.choice(["00006", "00007", "00008"])
        person_fields = {JOCKEY: jockey, JOCKEY_NAME: f"Rider {jockey}"}
        person_fields |= {TRAINER: trainer, TRAINER_NAME: f"Stable {trainer}"}
        padded_fields = {name: f"{value:02d}" for name, value in numeric_fields.items()}
        rows.append(
            {
                **key,
                HORSE: horse,
                "bamei": f"Horse {horse}  ",
                **person_fields,
                **padded_fields,
            }
        )
    return rows


def _build_payout(rng: random.Random, key: dict) -> dict:
    def generate_amount(bet_type: str, slot: int) -> str:
        has_payout = (
            slot <= (3 if bet_type in ("fukusho", "wide") else 1) or rng.random() < 0.1
        )
        return (
            f"{rng.choice([110, 220, 350, 1100, rng.randint(100, 90000)]):09d}"
            if has_payout
            else " "
        )

    return {
        **key,
        **{name: generate_amount(*slot) for name, slot in PAYOUT_AMOUNTS.items()},
    }


def _build_pedigree(rng: random.Random) -> list[dict]:
    # Cover a deep lineage, a three-node cycle, a self-loop and a dangling sire reference.
    sires = {f"S{number:02d}": f"S{number + 1:02d}" for number in range(11)}
    sires |= {"L1": "L2", "L2": "L3", "L3": "L1", "T1": "L2", "SELF": "SELF"}
    sires |= {f"M{number}": rng.choice(list(sires)) for number in range(6)}
    stallions = ["S00"] * 5 + ["S03", "T1", "L3", "SELF", "ABSENT"]
    sires |= {
        horse: rng.choice(stallions)
        for horse in (*_HORSES, HOT_KEY_HORSE, "0000000000")
    }
    return [
        {
            HORSE: horse,
            "bamei": f" Horse {horse} ",
            "ketto_joho_01a": sire,
            "ketto_joho_01b": f"Sire {sire}  ",
            "ketto_joho_02a": f"M{rng.randrange(7)}",
            "ketto_joho_02b": "Dam　 ",
            "ketto_joho_03a": rng.choice(["S05", "S06"]),
            "ketto_joho_03b": "   ",
        }
        for horse, sire in sires.items()
    ]


def _inject_edge_case_values(rng: random.Random, row: dict, probability: float) -> dict:
    def sample_edge_case(name: str) -> str | None:
        if name in (HORSE, JOCKEY, TRAINER) or name.endswith(("1a", "2a", "3a")):
            return rng.choice(EDGE_CASE_IDS)
        return rng.choice(
            EDGE_CASE_NAMES
            if "mei" in name or name.endswith("b")
            else EDGE_CASE_NUMBERS
        )

    return {
        name: (
            sample_edge_case(name)
            if name not in RACE_KEY and rng.random() < probability
            else value
        )
        for name, value in row.items()
    }


def _perturb_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Inject edge-case values, drop some rows, add exact and conflicting duplicates, and shuffle."""
    perturbed = []
    for row in rows:
        base = _inject_edge_case_values(rng, row, 0.025)
        variant = _inject_edge_case_values(rng, row, 0.3)
        perturbed += rng.choices(
            [[base], [], [base, base], [base, variant]], [86, 2, 6, 6]
        )[0]
    rng.shuffle(perturbed)
    return perturbed


def _build_feeds(
    rng: random.Random, results: list[dict]
) -> tuple[list[dict], list[dict]]:
    base_time = datetime(2023, 1, 1, 12, tzinfo=timezone.utc)
    keyed_rows = [
        row for row in results if all(row[name] is not None for name in RACE_KEY)
    ]
    starts = [*keyed_rows[300:330], *rng.sample(keyed_rows, 40), *keyed_rows[-25:]]
    updates, ticks = [], []
    for start in starts + [{**start, HORSE: "NEWCOMER"} for start in starts[::15]]:
        start_key = {name: start[name] for name in (*RACE_KEY, HORSE)}
        for _ in range(rng.randint(1, 4)):
            issued_at = base_time + timedelta(
                minutes=rng.choice([0, 0, 30, 75, 120, 40_000])
            )
            change_kind = rng.choice("UUUUXD")
            finish = f"0{rng.randrange(5)}"
            jockey = f"0001{rng.randrange(3)}"
            changes = {"kakutei_chakujun": finish, JOCKEY: jockey}
            payload = (
                {}
                if change_kind == "D"
                else _inject_edge_case_values(rng, {**start, **changes}, 0.08)
            )
            metadata = {
                "update_id": len(updates),
                "issued_at": issued_at,
                "received_at": issued_at,
            }
            updates.append(
                {**payload, **start_key, **metadata, "change_kind": change_kind}
            )
        for _ in range(rng.randint(0, 7)):
            offset_seconds = rng.choice([-7201, -7200, -2700, -300, -1, 0, 0, 1, 299])
            quoted_at = base_time + timedelta(seconds=offset_seconds)
            delay = timedelta(seconds=rng.choice([0, 5, 5, 600, 600.001, 900_000]))
            prices = [f"{rng.randint(11, 300):04d}" for _ in range(20)]
            odds = rng.choice(EDGE_CASE_NUMBERS[:6] + prices)
            metadata = {
                "tick_id": len(ticks),
                "quoted_at": quoted_at,
                "received_at": quoted_at + delay,
            }
            ticks.append(
                {
                    **start_key,
                    **metadata,
                    "umaban": start["umaban"],
                    "tansho_odds": odds,
                }
            )
    for feed in (updates, ticks):
        feed += rng.sample(feed, len(feed) // 5)
        rng.shuffle(feed)
    return updates, ticks
