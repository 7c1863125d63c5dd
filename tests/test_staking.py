"""Check ticket pricing, settlement and staking against an enumeration of all finishing orders."""

from datetime import date
from itertools import combinations, permutations
from statistics import mean

import pytest

from formbook.betting import staking
from formbook.betting.tickets import price_tickets
from formbook.periods import parse_race_day
from formbook.schemas import HORSE
from formbook.storage.scratch import materialize
from tests.building import build_dataframe, race_key
from tests.comparing import assert_same_rows
from tests.test_plans import get_executed_plan

# H is the only value bet to win, although the model's probability exceeds the market's by a
# larger absolute margin for four other horses.
MARKET = dict(zip("ABCDEFGH", (0.15, 0.15, 0.15, 0.15, 0.2, 0.1, 0.09, 0.01)))
MODEL = dict(zip("ABCDEFGH", (0.2, 0.19, 0.18, 0.17, 0.12, 0.07, 0.05, 0.02)))
BRACKETS = dict(zip("ABCDEFGH", (1, 2, 2, 3, 3, 3, 4, 10)))
AMOUNTS = {
    "tansho": [800],
    "fukusho": [210, 150, 170],
    "wakuren": [700],
    "umaren": [1500],
    "wide": [400, 450, 500],
    "umatan": [3000],
    "sanrenfuku": [2500],
    "sanrentan": [12000],
}
# Finishing positions of A to H and the official field size. The first race is training data, the
# third has a dead heat, the fourth is missing a runner and the fifth has a null field size.
RACES = {
    "20210101": ([1, 2, 3, 4, 5, 6, 7, 8], 8),
    "20220101": ([2, 1, 3, 4, 5, 6, 7, None], 8),
    "20230101": ([1, 1, 4, 3, 5, 6, 7, 8], 8),
    "20240101": ([1, 2, 3, 4, 5, 6, 7, 8], 9),
    "20240102": ([1, 2, 3, 4, 5, 6, 7, 8], None),
}
CUTOFF = date(2021, 12, 31)


def get_winning_tickets(order: str) -> list[tuple]:
    """Return the winning tickets for a top-three finishing order, in payout slot order."""
    return [
        ("tansho", order[0]),
        *(("fukusho", horse) for horse in order),
        ("wakuren", *map(str, sorted(BRACKETS[horse] for horse in order[:2]))),
        ("umaren", *sorted(order[:2])),
        *(("wide", *sorted(pair)) for pair in combinations(order, 2)),
        ("umatan", *order[:2]),
        ("sanrenfuku", *sorted(order)),
        ("sanrentan", *order),
    ]


def compute_ticket_probabilities(win_probs: dict) -> dict[tuple, float]:
    ticket_probs = {}
    for order in permutations(win_probs, 3):
        a, b, c = map(win_probs.get, order)
        for ticket in get_winning_tickets(order):
            ticket_probs[ticket] = ticket_probs.get(ticket, 0) + a * b / (1 - a) * c / (
                1 - a - b
            )
    return ticket_probs


def get_ticket_payouts(order: str) -> dict[tuple, int]:
    return dict(
        zip(
            get_winning_tickets(order),
            (amount for slots in AMOUNTS.values() for amount in slots),
        )
    )


def expected_returns() -> dict[tuple, float]:
    market_probs = compute_ticket_probabilities(MARKET)
    training_payouts = get_ticket_payouts("ABC")
    payout_rates = {
        bet_type: mean(
            payout * market_probs[ticket]
            for ticket, payout in training_payouts.items()
            if ticket[0] == bet_type
        )
        for bet_type in AMOUNTS
    } | {"tansho": 80}
    return {
        ticket: prob * payout_rates[ticket[0]] / market_probs[ticket]
        for ticket, prob in compute_ticket_probabilities(MODEL).items()
    }


def index_by_ticket(tickets_df, year: int) -> dict:
    rows = tickets_df.filter(f"year(race_date) = {year}").collect()
    rows_by_ticket = {(row.bet_type, *row.selection): row for row in rows}
    assert len(rows_by_ticket) == len(rows)
    return rows_by_ticket


@pytest.fixture(scope="module")
def runners(spark):
    rows = [
        (
            f"{day}0501",
            horse,
            parse_race_day(day),
            field_size,
            horse_number,
            BRACKETS[horse],
        )
        + (0.8 / MARKET[horse], finish, MARKET[horse], MODEL[horse])
        for day, (finishes, field_size) in RACES.items()
        for horse_number, (horse, finish) in enumerate(zip(MARKET, finishes), start=1)
    ]
    rows += [
        ("202501010501", horse, date(2025, 1, 1), 4, 1, 1, 3.2, 5, 0.25, 0.25)
        for horse in "ABCD"
    ]
    schema = (
        f"race_id string, {HORSE} string, race_date date, field_size int, horse_number int, "
        "bracket int, odds double, finish int, market_chance double, win_probability double"
    )
    return materialize(spark.createDataFrame(rows, schema).coalesce(1))


@pytest.fixture(scope="module")
def payouts(spark):
    payout_columns = {
        f"haraimodoshi_{bet_type}_{slot}": str(amount)
        for bet_type, amounts in AMOUNTS.items()
        for slot, amount in enumerate(amounts, start=1)
    }
    return build_dataframe(
        spark,
        "payouts",
        [{**race_key(day), **payout_columns} for day in (*RACES, "20250101")],
    )


@pytest.fixture(scope="module")
def priced(runners, payouts):
    return materialize(
        price_tickets(staking.filter_complete_fields(runners), payouts, CUTOFF, 110)
    )


@pytest.fixture(scope="module")
def trials(spark):
    rows = [(bet_type, 110, True) for bet_type in AMOUNTS]
    schema = "bet_type string, threshold int, chosen boolean"
    return materialize(spark.createDataFrame(rows, schema))


def test_tickets_are_priced_from_market_and_training_payouts(priced):
    actual = index_by_ticket(priced, 2022)
    probs = compute_ticket_probabilities(MODEL)
    returns = expected_returns()
    assert (
        set(actual)
        == {ticket for ticket in probs if len(ticket) < 4 or returns[ticket] >= 110}
        < set(probs)
    )
    for ticket, row in actual.items():
        assert row.chance == pytest.approx(probs[ticket])
        assert row.chance * row.payout == pytest.approx(returns[ticket])


def test_tiled_pricing_matches_untiled_pricing(runners, payouts, priced, monkeypatch):
    monkeypatch.setattr("formbook.betting.tickets._TILE_RUNNERS", 3)
    tiled_df = price_tickets(
        staking.filter_complete_fields(runners), payouts, CUTOFF, 110
    )
    columns = (
        "race_id",
        "bet_type",
        "concat_ws('-', selection) picks",
        "chance",
        "payout",
        "paid",
    )
    assert_same_rows(tiled_df.selectExpr(*columns), priced.selectExpr(*columns))


def test_small_field_pays_two_places(priced):
    assert index_by_ticket(priced, 2025)["fukusho", "A"].chance == pytest.approx(0.5)


def test_settles_tickets_including_dead_heats(priced):
    for year, expected in (
        (2022, get_ticket_payouts("BAC")),
        (2023, get_ticket_payouts("BAD") | get_ticket_payouts("ABD")),
    ):
        assert {
            ticket: row.paid
            for ticket, row in index_by_ticket(priced, year).items()
            if row.paid
        } == expected


def test_kelly_stakes_are_placed_on_value_bets_only(priced, trials):
    rules = staking.StakingRules(bankroll=10**12, max_race_share=1.0)
    rows_by_ticket = index_by_ticket(staking.with_stakes(priced, trials, rules), 2022)
    staked_tickets = {ticket for ticket, row in rows_by_ticket.items() if row.stake}
    assert staked_tickets == {
        ticket for ticket, value in expected_returns().items() if value >= 110
    }
    assert [ticket for ticket in staked_tickets if ticket[0] == "tansho"] == [
        ("tansho", "H")
    ]
    for row in map(rows_by_ticket.get, staked_tickets):
        full_kelly = (row.expected_return - 100) / (row.payout - 100)
        unrounded_stake = rules.bankroll * rules.kelly_fraction * full_kelly
        assert (
            row.stake % 100 == 0
            and unrounded_stake - 100.001 < row.stake <= unrounded_stake + 0.001
        )


def test_threshold_selection_requires_profit_and_enough_wins(spark):
    rows = [("tansho", 0.5, 250.0, 0)] * 60 + [("tansho", 0.5, 300.0, 300)] * 10
    rows += [("wide", 0.5, 500.0, 0)] * 60 + [("wide", 0.5, 500.0, 500)] * 10
    rows += [("umaren", 0.5, 500.0, 90_000)]
    tickets_df = spark.createDataFrame(rows, ["bet_type", "chance", "payout", "paid"])
    chosen_thresholds = (
        staking.evaluate_thresholds(tickets_df, staking.StakingRules())
        .filter("chosen")
        .collect()
    )
    assert [(row.bet_type, row.threshold) for row in chosen_thresholds] == [
        ("tansho", 140)
    ]


def test_stakes_are_capped_per_race_and_summary_totals_reconcile(
    runners, priced, trials
):
    rules = staking.StakingRules()
    tickets_df = materialize(staking.with_stakes(priced, trials, rules))
    summary_df = staking.staking_summary(
        tickets_df, staking.race_decisions(runners, tickets_df)
    )
    totals = {
        row.race_year: row for row in summary_df.filter("bet_type = 'ALL'").collect()
    }
    for total in (totals[2022], totals[2023]):
        year_tickets = index_by_ticket(tickets_df, total.race_year).values()
        assert 0 < total.staked == sum(row.stake for row in year_tickets)
        assert total.staked <= rules.max_race_share * rules.bankroll
        assert total.returned == sum(
            row.stake // 100 * row.paid for row in year_tickets
        )
        assert total.flat_roi == pytest.approx(mean(row.paid for row in year_tickets))
        assert total.roi == pytest.approx(100 * total.returned / total.staked)
        assert total.race_count == total.bet_races == 1
    assert totals[2024].race_count == totals[2024].incomplete_field_races == 2
    assert totals[2025].race_count == totals[2025].no_value_races == 1


def test_ticket_enumeration_does_not_shuffle(runners, payouts):
    assert "Exchange" not in get_executed_plan(
        price_tickets(runners, payouts, CUTOFF, 110)
    )
