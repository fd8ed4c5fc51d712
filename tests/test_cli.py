"""End-to-end CLI tests, from listing files to alert emails."""

from tests.support import read_output_lines, collect_sorted_rows
from tickbell.cli import main
from tickbell.streaming.mailer import read_file_outbox, read_outbox

# The listings, quotes and email addresses are synthetic.
RESPONSE_TEMPLATE = """<query><results>
<quote Symbol="AAA"><Date>{day}</Date><High>{high}</High><Low>10</Low><Volume>900</Volume></quote>
<quote Symbol="BBB"><Date>{day}</Date><High>6</High><Low>4</Low><Volume>300</Volume></quote>
</results></query>"""
INPUT_FILES = {
    "main.txt": "Symbol|Name|Market\nAAA|Alpha Inc|Q\nAAA.W|Alpha warrant|Q\n",
    "other.txt": "BBB|Beta Ltd|N\n",
    "2014-01-01.xml": RESPONSE_TEMPLATE.format(day="2014-06-30", high=12),
    "rules.txt": (
        "a@example.com,AAA,0,>,P,12\nb@example.com,_MIX,0,<,P,50\nc@example.com,BBB,0,>,V,300\n"
    ),
    "portfolios.txt": "_MIX,AAA,2,BBB,3\n",
}


def test_pipeline_runs_end_to_end_from_listings_to_emails(spark, tmp_path):
    def run(command):
        main(command.replace("$", str(tmp_path)).split())

    for name, content in INPUT_FILES.items():
        (tmp_path / name).write_text(content)

    run("symbol-master $/main.txt $/other.txt --header Symbol --out $/master")
    assert [line.split("|")[0] for line in read_output_lines(tmp_path / "master")] == [
        "AAA",
        "AAA.W",
        "BBB",
    ]
    run(
        "backfill $/master --years 2014 --url file://$/{start_date}.xml --out $/fetched/first"
    )
    assert len(read_output_lines(tmp_path / "fetched/first/bars")) == 2
    (tmp_path / "2014-07-01.xml").write_text(
        RESPONSE_TEMPLATE.format(day="2014-12-31", high=20)
    )
    run(
        "refetch $/fetched/first --url file://$/{start_date}.xml --out $/fetched/second"
    )

    run("snapshot $/fetched/*/bars --out $/ticks --set-aside $/unusable")
    run("submit-rules $/rules.txt --out $/rules --ids $/ids")
    run("submit-portfolios $/portfolios.txt --out $/portfolios")
    run("alerts $/ticks $/rules $/portfolios --out $/alerts --once")
    run("mailer $/alerts --out $/mailer --once")
    assert collect_sorted_rows(
        read_outbox(spark, f"{tmp_path}/mailer"), "recipient", "body", "observed"
    ) == [
        ("a@example.com", "AAA>12.0", 15.0),
        ("b@example.com", "_MIX<50.0", 45.0),
    ]

    run("upsample $/fetched/*/bars --total 25 --out $/upsampled")
    run("publish-ticks $/upsampled --file-size 10 --out $/more-ticks")
    assert read_output_lines(tmp_path / "more-ticks") == read_output_lines(
        tmp_path / "upsampled"
    )
    assert len(list(tmp_path.glob("more-ticks/*/file_no=*"))) == 3


def test_stored_tables_can_be_replayed_ingested_and_queried(spark, data_dir, tmp_path):
    main(["replay", data_dir, "--hold-off", "--out", f"{tmp_path}/replayed"])
    main(["query", "holdoff_alerts", data_dir, "--out", f"{tmp_path}/queried"])
    query_df = spark.read.parquet(f"{tmp_path}/queried")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/replayed"), *query_df.columns
    ) == collect_sorted_rows(query_df)

    main(
        [
            "ingest",
            f"{data_dir}/quote_responses.parquet",
            "--out",
            f"{tmp_path}/ingested",
        ]
    )
    assert {
        line.count(",") for line in read_output_lines(tmp_path / "ingested" / "bars")
    } == {7}


def test_each_exported_alert_is_emailed_exactly_once(spark, data_dir, tmp_path):
    main(
        [
            "export-alerts",
            data_dir,
            "--start",
            "2015-03-02T14:30",
            "--out",
            f"{tmp_path}/fired",
        ]
    )
    lines = read_output_lines(tmp_path / "fired")
    assert ",2015-03-02T14:30:00.000Z," in lines[0]
    for _ in range(2):
        main(
            ["mail-files", f"{tmp_path}/fired", "--out", f"{tmp_path}/mailer", "--once"]
        )
        outbox_df = read_file_outbox(spark, f"{tmp_path}/mailer")
        assert collect_sorted_rows(outbox_df, "run_no", "recipient") == sorted(
            (1, x.split(",")[1]) for x in lines
        )
