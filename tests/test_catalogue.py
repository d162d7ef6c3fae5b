"""Test CSV exports, catalogue seeding and staging. All records are synthetic, including the corrupt ones."""

import csv
import io
import random

from pyspark.sql import functions as F

from tests.rows import MORNING, make_listings_df, make_df_from_tuples, values
from weathermart.functions.text import split_csv_fields, unquote
from weathermart.operators.apps import compute_category_index, build_staged_apps
from weathermart.operators.listings import parse_csv_records, cast_listings
from weathermart.plans.stages import seed_catalogue, stage_catalogue
from weathermart.schemas import EXPORT_RECORDS, EXPORTS, RAW_APPS, STAGED_APPS
from weathermart.sources.exports import read_export, write_exports


def make_export(spark, header, lines):
    records_df = make_df_from_tuples(
        spark, [(i, 1, line) for i, line in enumerate(lines)], **EXPORT_RECORDS.columns
    )
    return records_df, make_df_from_tuples(
        spark, [(1, MORNING, header)], **EXPORTS.columns
    )


def test_split_csv_fields_matches_python_csv_module(spark):
    rng = random.Random(4)
    lines = [
        "".join(rng.choices('a ,,""\\', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    lines.append('"' + 'long ""field"", ' * 20_000 + '",end')
    fields = F.transform(split_csv_fields(F.col("line")), unquote)

    for line, actual in (
        make_df_from_tuples(spark, zip(lines), line="string")
        .select("line", fields)
        .collect()
    ):
        expected = (
            next(csv.reader([line]))
            if len(line) < 100
            else ['long "field", ' * 20_000, "end"]
        )
        assert actual == expected, line


def test_numeric_fields_are_parsed_leniently(spark):
    cases = [
        ('1,"10,000+",$4.99', 1.0, 10000, 4.99),
        ("5,3.0M,Everyone", 5.0, 30, 0.0),
        ('0.9,-5,"$1,099.00"', None, 5, 0.0),
        ("19,Free,1e999", None, None, 0.0),
        ("NaN,9223372036854775808,$ 2", None, None, 2.0),
        ("4f,٣,", None, None, 0.0),
    ]
    export = make_export(
        spark, "App,Rating,Installs,Price", [f"A,{case[0]}" for case in cases]
    )
    assert values(
        cast_listings(parse_csv_records(*export)),
        "record_id",
        "rating",
        "installs",
        "price",
    ) == [(i, *case[1:]) for i, case in enumerate(cases)]


def test_multipart_export_round_trip_preserves_order(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        ("a" + "".join(rng.choices('b ,"\\\n#é', k=4)) + "z", str(i))
        for i in range(400)
    ]
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    records_df, exports_df = make_export(spark, "App,Reviews", lines)

    (path,) = write_exports(
        exports_df, records_df.orderBy(F.rand(1)), str(tmp_path / "exports"), parts=12
    )
    restored_df = read_export(spark, path)
    assert len(restored_df.inputFiles()) == 12
    assert [
        (row.app, row.reviews) for row in restored_df.orderBy("record_id").collect()
    ] == rows


def test_unusual_column_names_are_tolerated_and_last_duplicate_is_used(spark, tmp_path):
    header = "App,,v1.0,`x`,app, Type ,App"
    line = "first,1,2,3,4,Paid,last"
    (tmp_path / "apps.csv").write_text(f"{header}\n{line}\n")
    for df in (
        read_export(spark, str(tmp_path / "apps.csv")),
        parse_csv_records(*make_export(spark, header, [line])),
    ):
        assert values(df, "app", "type", "price") == [("last", "Paid", None)]


def test_file_and_archived_records_yield_same_listings(spark, tmp_path):
    lines = [
        '"a\r\nb",1',
        '"a\rb",2',
        ' "a,3',
        'a""b,4',
        '"""",5',
        '"a\\",6',
        "#a,7",
        "a\0b,8",
        '"a" ,9',
        '"",10',
    ]
    records_df, exports_df = make_export(spark, "App,Reviews", lines)
    (path,) = write_exports(exports_df, records_df, str(tmp_path / "exports"))
    from_file = read_export(spark, path)
    from_records = parse_csv_records(records_df, exports_df)
    assert values(cast_listings(from_file), "reviews", "app") == values(
        cast_listings(from_records), "reviews", "app"
    )


def test_random_records_with_closed_quotes_parse_identically_from_file(spark, tmp_path):
    rng = random.Random(5)

    def generate_field():
        quoted = (
            '"'
            + "".join(
                rng.choices(["a", ",", '""', "\n", "\r\n", " "], k=rng.randrange(6))
            )
            + '"'
        )
        unquoted = "".join(rng.choices('b" \\', k=rng.randrange(4))).lstrip('"')
        return rng.choice([quoted, unquoted, quoted + unquoted])

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(1, 4)))
        for _ in range(1500)
    ]
    records_df, exports_df = make_export(
        spark, "App,Type,Genres", [*lines, '"Best" App,1', "Long" + ",x" * 21_000]
    )
    (path,) = write_exports(exports_df, records_df, str(tmp_path / "exports"), parts=3)
    from_file, from_records = (
        cast_listings(df).orderBy("record_id").select("app", "type", "genres").collect()
        for df in (read_export(spark, path), parse_csv_records(records_df, exports_df))
    )
    assert from_file == from_records
    assert [row.app for row in from_file[-2:]] == ["Best App", "Long"]


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    (tmp_path / "apps.csv").write_text('App,Reviews\nA,1\n"open,2\nB,3\nC,4\n')
    assert values(read_export(spark, str(tmp_path / "apps.csv")), "app") == [
        "A",
        "B",
        "C",
        "open,2",
    ]


def test_multiline_records_are_reassembled_in_parallel_across_file_splits(
    spark, tmp_path
):
    rng = random.Random(6)
    names = [
        "a" + "".join(rng.choices('b,"\n', k=rng.randrange(30))) for _ in range(60)
    ] + ["long\n" * 60]
    rows = [(name, str(i)) for i, name in enumerate(names)]
    after_open_quote = [(f"late{i}", "1") for i in range(30)]
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerows(
        [("App", "Reviews"), *rows]
    )
    (tmp_path / "apps.csv").write_text(
        buffer.getvalue() + '"open,2\n' + "\n".join(map(",".join, after_open_quote))
    )
    test_conf = {
        "spark.sql.files.maxPartitionBytes": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in test_conf}
    try:
        for name, value in test_conf.items():
            spark.conf.set(name, value)
        actual = (
            read_export(spark, str(tmp_path / "apps.csv"))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    actual.sort(key=lambda row: row.record_id)
    assert [(row.app, row.reviews) for row in actual] == [
        *rows,
        ("open,2", None),
        *after_open_quote,
    ]
    assert len({row.task for row in actual}) > 1


def test_seeding_keeps_first_record_per_app_from_first_export_with_apps(
    warehouse, tmp_path
):
    contents = {
        "empty.csv": b"",
        "nameless.csv": b"App,Installs\n ,5\n",
        "first.csv": b'\xef\xbb\xbfInstalls,Size,App\r\n10,1M, A \r\n99,1M,A\r\n7,1M,"a"\r\n8,1M,Caf\xe9\r\n9\r\n',
        "later.csv": b"App,Installs\nNew,1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths = [str(tmp_path / name) for name in ("missing.csv", *contents)]
    raw_table = warehouse.table(RAW_APPS)

    assert seed_catalogue(paths[:3], raw_table) == 0
    assert seed_catalogue(paths, raw_table) == 3
    assert seed_catalogue(paths[-1:], raw_table) == 0
    assert values(raw_table.read(), "app", "installs", "category") == [
        ("A", 10, ""),
        ("Caf\N{REPLACEMENT CHARACTER}", 8, ""),
        ("a", 7, ""),
    ]


def test_staging_keeps_most_installed_listing_and_runs_once(spark, warehouse):
    rows = [{"app": "Same"}] * 3 + [
        {"app": "Grown", "installs": 10},
        {"app": "Grown", "installs": 99, "reviews": 1},
        {"app": "Grown", "installs": 99, "reviews": 2},
        {"app": "Zero", "installs": 0},
        {"app": "Unknown", "installs": None},
        {"app": ""},
    ]
    staged_table = warehouse.table(STAGED_APPS)
    assert stage_catalogue(make_listings_df(spark, rows), staged_table) == 3
    assert stage_catalogue(make_listings_df(spark, [{"app": "New"}]), staged_table) == 0
    assert values(staged_table.read(), "app", "installs", "reviews") == [
        ("Grown", 99, 1),
        ("Same", 100, 10),
        ("Zero", None, 10),
    ]


def test_app_is_free_when_type_is_free_or_price_is_explicitly_zero(spark):
    rows = [
        {"app": "A", "price": 0.0},
        {"app": "B", "price": None},
        {"app": "C", "type": "free", "price": 3.0},
    ]
    assert values(
        build_staged_apps(make_listings_df(spark, rows, type="Paid")),
        "app",
        "is_free",
        "price",
    ) == [
        ("A", 1, 0.0),
        ("B", 0, 0.0),
        ("C", 1, 3.0),
    ]


def test_category_index_divides_by_overall_mean_without_bigint_overflow(spark):
    unit = 10**18
    apps = [
        ("GAME", 4 * unit),
        ("GAME", 8 * unit),
        (" social", 2 * unit),
        (None, 2 * unit),
        ("TOOLS", 0),
    ]
    rows = [
        {"app": str(n), "category": category, "installs": installs}
        for n, (category, installs) in enumerate(apps)
    ]
    assert values(
        compute_category_index(build_staged_apps(make_listings_df(spark, rows)))
    ) == [
        ("GAME", 4.5, None, 2, 1.5),
        ("SOCIAL", 4.5, 2 * unit, 1, 0.5),
    ]
