"""Tests for the form guide's per-race JSON documents."""

import json
from pathlib import Path
from formbook.jobs.features import publish_form_guide
from formbook.schemas import HORSE
from formbook.storage.tables import JsonLinesTable
from tests.building import race, race_key, result, write_tables


def read_published_documents(spark, output_dir: Path) -> dict[str, list[dict]]:
    """Read each year's documents directly from the JSON files, as a non-Spark consumer would."""
    guide_dir = output_dir / "form_guide"
    partitions = JsonLinesTable(spark, str(guide_dir)).parts
    files_by_year = {
        year: (guide_dir / folder).glob("*.json")
        for year, (folder,) in partitions.items()
    }
    return {
        year: [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        for year, files in files_by_year.items()
    }


def test_document_includes_past_runs_but_not_its_own_outcome(spark, tmp_path):
    first_race = race_key("20210101")
    second_race = race_key("20220101")
    output_dir = tmp_path / "out"

    def publish(name: str, finishes: tuple, race_time: str, *extra_races: dict) -> dict:
        results = [
            result(first_race, "A", 2, soha_time="2001"),
            result(first_race, "B", 1, soha_time="1598"),
            result(
                second_race,
                "A",
                finishes[0],
                umaban="02",
                soha_time=race_time,
                kohan_3f=race_time,
            ),
            result(
                second_race,
                "C",
                finishes[1],
                umaban="01",
                corner_01_tsuka_juni=race_time,
            ),
            *(result(key, "D", 1) for key in extra_races),
        ]
        races = map(race, (first_race, second_race, *extra_races))
        horse_names = (" ", "Ann", "Bo")
        pedigree = [
            {HORSE: "A", "bamei": horse_name, "ketto_joho_01b": "Sire "}
            for horse_name in horse_names
        ]
        data_dir = write_tables(
            tmp_path / name, races=races, results=results, pedigree=pedigree
        )
        publish_form_guide(spark, data_dir, str(output_dir))
        return read_published_documents(spark, output_dir)

    before = publish("before", (1, 2), "1345", race_key("20230101"))
    (document,) = before["2022"]
    assert (document["race_date"], document["distance"]) == ("2022-01-01", 1600)
    new_runner, returning_runner = document["runners"]
    assert (new_runner[HORSE], new_runner["past_runs"]) == ("C", [])
    assert (
        returning_runner["bamei"],
        returning_runner["sire_name"],
        returning_runner["last_finish"],
    ) == ("Ann", "Sire", 2)
    assert [
        (run["winner"], run["tenths_behind"]) for run in returning_runner["past_runs"]
    ] == [("B", 3)]

    del before["2023"]
    assert publish("after", (0, 1), "1400") == before
