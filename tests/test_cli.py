import json

from lanewise import schemas
from lanewise.cli import main
from lanewise.sources.tables import Table
from tests import example
from tests.building import T, document, make_df, to_utc_datetime
from tests.comparing import assert_same_rows, data_folder


def test_daily_pipeline_end_to_end(spark, tmp_path, capsys):
    example.write_landing_data(tmp_path / "landing")
    make_df(
        spark, [document(example.SEGMENTS, example.MODEL)], schemas.METADATA
    ).write.parquet(f"{tmp_path}/metadata")
    tick = (
        1,
        "run",
        to_utc_datetime(0),
        to_utc_datetime(0),
        to_utc_datetime(T + 1),
        to_utc_datetime(T + 2),
        1,
        10,
    )
    make_df(spark, [tick], schemas.REPLAY_TICK).write.parquet(f"{tmp_path}/ticks")
    model_args = f"--metadata {tmp_path}/metadata --version 3"
    for command in (
        "init",
        f"ingest-readings --landing {tmp_path}/landing/readings --days 2024-01-15",
        f"stream-ingest --landing {tmp_path}/landing/incidents --feed incidents",
        f"stream-ingest --landing {tmp_path}/landing/weather --feed weather",
        f"features {model_args} --start 2024-01-15 --end 2024-01-16",
        f"daily-features {model_args} --as-of 2024-01-17T20:00",
        f"predict {model_args} --dates 2024-01-15 2024-01-16",
        f"backfill --ticks {tmp_path}/ticks --output {tmp_path}/backfill",
        f"backfill --ticks {tmp_path}/ticks --output {tmp_path}/logs --sources features --intervals features=1",
        f"roll-out {model_args} --old-version 3 --start 2024-01-15 --end 2024-01-16",
        f"follow-backfill --backfill {tmp_path}/backfill --output {tmp_path}/advanced",
        "evolve --of-feed weather --add uv_index:double",
        "merge-files --logs features",
        f"nightly {model_args} --landing {tmp_path}/landing/readings --as-of 2024-01-20T20:00",
    ):
        main([*command.split(), "--warehouse", f"{tmp_path}/warehouse"])

    json_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("{")
    ]
    ingestion, backfill, _, _, evolution, compaction, nightly = map(
        json.loads, json_lines
    )
    assert ingestion == {
        "file_name": "d4_2024_01_15.txt.gz",
        "n_loaded": 5,
        "n_rejected": 1,
        "status": "loaded",
    }
    assert backfill == {
        "n_emitted": {"readings": 4, "incidents": 2, "weather": 3},
        "finished": {"run": False},
    }
    assert (
        evolution == {"schema_version": 2, "n_recovered": 0}
        and compaction["after"]["n_files"] == 1
    )
    assert (nightly["night"], set(nightly["rows_written"].values())) == (
        "2024-01-20",
        {0},
    )
    assert Table.open(spark, f"{tmp_path}/advanced").read().count() == 3
    predictions = Table.open(spark, f"{tmp_path}/warehouse/predictions").read()
    assert_same_rows(
        predictions.select("segment_id", "timestamp", "output"),
        example.PREDICTIONS,
        1e-6,
    )
    slices = spark.read.parquet(f"{tmp_path}/backfill/slices").select("feed", "n_rows")
    assert_same_rows(slices, [("readings", 4), ("incidents", 2), ("weather", 3)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/logs/features").select(
            "segment_id", "timestamp"
        ),
        [(1, T), (2, T)],
    )


def test_runs_query_by_name(spark, tmp_path):
    main(
        [
            "query",
            "--name",
            "metadata_lookup",
            "--tables",
            data_folder("sf0.001"),
            "--output",
            f"{tmp_path}/weights",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/weights").count() == 55
