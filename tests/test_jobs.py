"""Test the file-based jobs end to end through the CLI, using the example configs."""

from pathlib import Path

import pytest
from gridloom.cli import main
from gridloom.sinks.csv_folders import read_copied_files, read_report
from gridloom.sources import config
from gridloom.store.scenarios import ScenarioStore
from tests.support import create_df, rows, read_table_lines, write_files

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
YEARLY_HEADER = "REGION,TECHNOLOGY,YEAR,VALUE\n"
RATIO_HEADER = "REGION,TECHNOLOGY,FUEL,MODE_OF_OPERATION,YEAR,VALUE\n"

INPUT_FILES = {
    "base/TECHNOLOGY.csv": "VALUE\nPWRGASBBBXX01\nLNDOATHRTOT\n",
    "base/COMMODITY.csv": "VALUE\nOIL\nELCAAANO01\n",
    "base/EMISSION.csv": "VALUE\nSO2\nCO2\n",
    "base/MODE_OF_OPERATION.csv": "VALUE\n1\n9\n",
    "base/CapitalCost.csv": YEARLY_HEADER
    + "GLOBAL,PWRGASAAANO01,2025.0,1\nGLOBAL,LNDOATHRTOT,2025,2\n",
    "base/CapacityToActivityUnit.csv": "REGION,TECHNOLOGY,VALUE\nGLOBAL,OLD,7\n",
    "base/OutputActivityRatio.csv": RATIO_HEADER
    + "GLOBAL,PWRGASBBBXX01,ELCBBBXX01,1.0,2060.0,0\n",
    "base/DiscountRate.csv": "REGION,VALUE\nGLOBAL,0.05\n",
    "national/AAA/CapitalCost.csv": YEARLY_HEADER
    + "A,TURBINE_OLD,2025,300\nA,TURBINE_NEW,2025,400\n",
    "national/BBB/CapitalCost.csv": YEARLY_HEADER
    + "B,CENTRAL_1,2024,5\nB,CENTRAL_1,2027,500\n",
    "national/BBB/FixedCost.csv": YEARLY_HEADER,
    "clusters/clusters_AAA.csv": (
        "id,a,b,c,d,e,f,g,h,i,OAT Rain-fed High,OAT Irrigation Low\n3,,,,,,,,,,2,0.00001\n"
    ),
    "clusters/clusters_rain_AAA.csv": "id,rain\n03,1.234\n",
    "clusters/clusters_evap_AAA.csv": "id,OAT Irrigation Low\n3,0.789\n",
    "clusters/clusters_deficit_AAA.csv": "id,OAT Irrigation Low,OAT Rain-fed High\n3,0.456,0.456\n",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner. Options without a value use the matching example YAML or temp folder."""
    write_files(tmp_path, INPUT_FILES)

    def run_command(command: str, *options: str, **option_values) -> str:
        for option in options:
            example_path = EXAMPLES_DIR / f"{option}.yaml"
            option_values[option] = (
                example_path if example_path.exists() else tmp_path / option
            )
        main(
            [
                command,
                *(f"--{option}={value}" for option, value in option_values.items()),
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


def report(spark, folder: str, name: str) -> list[tuple]:
    return rows(spark.read.csv(f"{folder}/reports/{name}", header=True))


def test_assemble_handles_dirty_national_data_and_copies_extra_files(
    spark, run, tmp_path
):
    # The files for ZZZ (not in the crosswalk) and Homemade.csv are intentionally malformed.
    extra_files = {
        "notes.txt": "\N{BYTE ORDER MARK}a\r\n",
        "maps/empty": "",
        "Homemade.csv": 'A,A\n"x',
    }
    dirty_files = {
        "national/AAA/FixedCost.csv": "VALUE,YEAR,TECHNOLOGY,REGION\n7,2025,TURBINE_OLD,A\n",
        "national/BBB/FixedCost.csv": YEARLY_HEADER + "B,CENTRAL_1,2026,NA\n",
        "national/ZZZ/FixedCost.csv": "no,header\n1\n",
    }
    write_files(
        tmp_path,
        dirty_files | {f"base/{name}": text for name, text in extra_files.items()},
    )
    folder = run(
        "assemble", "structure", "crosswalk", "calendar", "base", "national", "output"
    )
    assert sorted(read_table_lines(folder, "FixedCost")[1:]) == [
        "GLOBAL,PWRGASAAANO01,2025,7.0",
        "GLOBAL,PWRGASBBBXX01,2026,0.0",
    ]
    output_path = Path(folder.removeprefix("file:"))
    assert {
        name: (output_path / name).read_bytes().decode() for name in extra_files
    } == extra_files
    assert rows(read_copied_files(spark, folder), "file_path") == sorted(
        zip(extra_files)
    )


def test_append_puts_base_rows_first_and_does_not_duplicate_structure(run):
    first_output = run("append", "structure", "base", "output")
    assert read_table_lines(first_output, "EMISSION") == ["VALUE", "SO2", "CO2", "NO"]
    assert read_table_lines(first_output, "FUEL")[:3] == ["VALUE", "OIL", "ELCAAANO01"]
    assert read_table_lines(first_output, "OutputActivityRatio")[1].endswith(
        "ELCBBBXX01,1,2060,0.0"
    )
    assert [
        line.split(",")[-1]
        for line in read_table_lines(first_output, "CapitalCost")[1:4]
    ] == [
        "1.0",
        "2.0",
        "80.0",
    ]

    second_output = run("append", "structure", "output", base=first_output)
    assert second_output != first_output
    for name in (
        "TECHNOLOGY",
        "FUEL",
        "EMISSION",
        "InputActivityRatio",
        "OutputActivityRatio",
    ):
        assert read_table_lines(second_output, name) == read_table_lines(
            first_output, name
        )


def test_fresh_model_supports_non_contiguous_years(run):
    folder = run("fresh", "structure", "output")
    assert read_table_lines(folder, "YEAR") == ["VALUE", "2025", "2026", "2030"]
    assert read_table_lines(folder, "ResidualCapacity")[1:] == [
        "GLOBAL,LNDOATHRTOT,2025,12.0",
        "GLOBAL,LNDOATHRTOT,2026,9.0",
    ]
    assert "GLOBAL,PWRGASAAASO01,GASAAA,2,2030,2.5" in read_table_lines(
        folder, "InputActivityRatio"
    )


def test_fresh_model_can_be_collapsed_to_country_level(run):
    folder = run(
        "collapse", "structure", "output", dataset=run("fresh", "structure", "output")
    )
    plants = [
        code
        for code in read_table_lines(folder, "TECHNOLOGY")
        if code.startswith("PWRGAS")
    ]
    assert plants == ["PWRGASAAAXX01", "PWRGASBBBXX01"]
    assert "GLOBAL,PWRGASAAAXX01,GASAAA,2,2030,2.5" in read_table_lines(
        folder, "InputActivityRatio"
    )


def test_fresh_model_can_be_published_to_store_and_exported(spark, run, tmp_path):
    store = ScenarioStore(spark, str(tmp_path / "store"))
    store.load(create_df(spark, "store_docs", [(1, "demo", None, "YEAR", [], None)]))
    run("publish", "structure", "store", model="demo", scenario="first")
    assert rows(store.set_members(), "code") == [("2025",), ("2026",), ("2030",)]
    assert set(rows(store.entries(), "scenario")) == {("first",)}

    export_dir = (
        run("export-store", "store", "output") + "/datasets/model-demo/scenario-first"
    )
    assert read_table_lines(export_dir, "YEAR") == ["VALUE", "2025", "2026", "2030"]
    assert "GLOBAL,PWRGASAAASO01,GASAAA,2,2030,2.5" in read_table_lines(
        export_dir, "InputActivityRatio"
    )


def test_land_model_declares_set_members_and_replaces_modes(spark, run):
    folder = run("land", "structure", "base", "clusters", "output")
    assert read_table_lines(folder, "MODE_OF_OPERATION") == ["VALUE", "1", "2", "3"]

    lines = read_table_lines(folder, "InputActivityRatio") + read_table_lines(
        folder, "OutputActivityRatio"
    )
    cluster_lines = [line for line in lines if ",LNDAGRAAAC03," in line]
    irrigated_rows = [line.split(",") for line in cluster_lines if ",2,2030," in line]
    assert {fields[2]: fields[5] for fields in irrigated_rows} == {
        "LOATLITOT": "1.0",
        "CRPOAT": "0.000011",
        "WTRPRCAAA": "1.2",
        "AGRWATAAA": "0.46",
        "WTREVTAAA": "0.79",
        "WTRGRCAAA": "0.044",
        "WTRSURAAA": "0.83",
    }

    technologies = read_table_lines(folder, "TECHNOLOGY")
    fuels = read_table_lines(folder, "FUEL")
    assert len(set(technologies)) == len(technologies) and len(set(fuels)) == len(fuels)
    assert {"LNDAGRAAAC03", "PWRGASA01", "PWRTRNAAANO", "DEMPWRSURAAA"} <= set(
        technologies
    )
    assert {"CRPOAT", "ELCA01", "WTREVTBBB", "WTRGRCBBB", "LTIMTOT"} <= set(fuels)
    assert not {"PWRGAS", "AGRELCA02"} & set(fuels)
    assert report(spark, folder, "created_fuels") == [
        ("ELCAAANO02", "1", "PWRTRNAAANO")
    ]


def test_land_model_runs_without_base_dataset(run):
    folder = run("land", "structure", "clusters", "output")
    assert read_table_lines(folder, "REGION") == ["VALUE", "GLOBAL"]
    assert "GLOBAL,LNDAGRAAAC03,CRPOAT,1,2026,2.2" in read_table_lines(
        folder, "OutputActivityRatio"
    )


def test_ingest_inbox_without_upload_log(spark, run, tmp_path):
    # The empty file, the text file and the last CSV row are intentionally invalid.
    files = {
        "d1/AAA/CapitalCost.csv": "",
        "d1/AAA/FixedCost.csv": YEARLY_HEADER + "\r\nR,A,2030.0,1\r\nR,A,soon,2\r\n",
        "d1/read me.txt": "hello",
    }
    write_files(tmp_path / "inbox", files)
    folder = run("ingest", "inbox", "output")
    accepted_df = spark.read.parquet(f"{folder}/rows/param=FixedCost")
    assert rows(accepted_df, "file_id", "line_no", "country", "model_year") == [
        (2, 3, "AAA", 2030)
    ]
    assert rows(spark.read.parquet(f"{folder}/quarantine")) == [
        (1, 0, "d1/AAA/CapitalCost.csv", "bad_header", None),
        (2, 4, "d1/AAA/FixedCost.csv", "bad_integer", "R,A,soon,2"),
        (3, 0, "d1/read me.txt", "unknown_table", None),
    ]


def test_collect_output_is_valid_translate_input(spark, tmp_path, capsys):
    # The year "soon" and the empty file in the latest delivery are intentionally invalid.
    reordered_csv = "VALUE,YEAR,TECHNOLOGY,REGION\n350,2025.0,TURBINE_OLD,A\n1,soon,X,A\n2,2025,B,A\n"
    files = {
        "inbox/d1/AAA/CapitalCost.csv": YEARLY_HEADER + "A,TURBINE_OLD,2025,300\n",
        "inbox/d2/AAA/CapitalCost.csv": reordered_csv,
        "inbox/d2/BBB/FixedCost.csv": YEARLY_HEADER,
        "inbox/d3/AAA/CapitalCost.csv": "",
        "base/CapitalCost.csv": YEARLY_HEADER,
    }
    root = write_files(tmp_path, files)
    main(["collect", f"--inbox={root}/inbox", f"--output={root}/national"])
    national_dir = capsys.readouterr().out.strip()
    expected = [YEARLY_HEADER.strip(), "A,TURBINE_OLD,2025,350.0", "A,B,2025,2.0"]
    assert read_table_lines(f"{national_dir}/AAA", "CapitalCost") == expected
    assert read_table_lines(f"{national_dir}/BBB", "FixedCost") == expected[:1]
    rejected_df = read_report(
        spark, national_dir, "quarantine", "file_id bigint, line_no int"
    )
    assert rows(rejected_df) == [(2, 3), (4, 0)]

    folder_args = (f"--{name}={root}/{name}" for name in ("base", "national", "output"))
    main(
        [
            "translate",
            f"--crosswalk={EXAMPLES_DIR}/crosswalk.yaml",
            "--single-file",
            *folder_args,
        ]
    )
    translated_lines = read_table_lines(capsys.readouterr().out.strip(), "CapitalCost")
    assert translated_lines[1:] == ["GLOBAL,PWRGASAAANO01,2025,350.0"]
