"""Test strict CSV parsing against a reference parser. All files are synthetic, and many are deliberately malformed."""

import random

from pyspark.sql.functions import spark_partition_id

from homeward import tables
from homeward.operators import branch_files
from homeward.plans import deliveries
from tests.support import collect_sorted_rows, table


def make_files_df(spark, *csv_texts):
    rows = [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(csv_texts)]
    return table(spark, rows, "file_id bigint, file_name string, csv_text string")


def parse_csv_strict(text):
    """Parse CSV text character by character and return its records, or None if it is malformed."""
    remaining, records, fields = text + "\r\n", [], []
    while remaining:
        if not fields and remaining.startswith(("\n", "\r\n")):
            remaining = remaining.partition("\n")[2]
            continue
        field = ""
        if remaining.startswith('"'):
            remaining = remaining[1:]
            while remaining.startswith('""') or (remaining and remaining[0] != '"'):
                field = field + remaining[0]
                remaining = remaining[2 if remaining[0] == '"' else 1 :]
            remaining = remaining[1:]
        else:
            while not remaining.startswith((",", "\n", "\r\n", '"')):
                field = field + remaining[0]
                remaining = remaining[1:]
        fields.append(field)
        if remaining.startswith(","):
            remaining = remaining[1:]
        elif remaining.startswith(("\n", "\r\n")):
            records, fields = [*records, fields], []
        else:
            return None
    return (
        records
        if records and all(len(record) <= len(records[0]) for record in records)
        else None
    )


def test_parsing_matches_reference_parser_on_random_files(spark):
    rng = random.Random(3)
    tokens = [
        "a",
        "é ",
        ",",
        ",",
        '"',
        '""',
        '"x,\r\n""y"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
    ]
    csv_texts = [
        "name,breed,color\n" + "".join(rng.choices(tokens, k=rng.randrange(9)))
        for _ in range(3_000)
    ]
    parsed = dict(enumerate(map(parse_csv_strict, csv_texts)))
    expected = [
        (file_id, index, *(field or None for field in [*record, "", ""][:3]))
        for file_id, records in parsed.items()
        for index, record in enumerate((records or [])[1:], start=1)
    ]
    records_df = branch_files.parse_file_records(make_files_df(spark, *csv_texts))
    assert (
        collect_sorted_rows(
            records_df, "file_id", "record_index", "name", "breed", "color"
        )
        == expected
    )
    rejected_df = branch_files.get_rejected_files(make_files_df(spark, *csv_texts))
    assert collect_sorted_rows(rejected_df, "file_id") == [
        (file_id,) for file_id, records in parsed.items() if records is None
    ]


def test_ingest_records_rejection_reasons(spark, warehouse):
    cases = {
        "\ufeff\r\n\n": "no header",
        "a,b\n1,2,3": "record wider than header",
        'a,b\n1,"2""': "unclosed quote",
        'a,b\n"1" ,2': "text after closing quote",
        'a,b\n1, "2"': "quote inside unquoted field",
    }
    deliveries.ingest_branch_files(
        warehouse, make_files_df(spark, *cases, '\ufeff\n"Name"\n"NA"\n""\n NA')
    )
    assert collect_sorted_rows(
        warehouse.read(tables.REJECTED_FILES), "file_id", "reason"
    ) == list(enumerate(cases.values()))
    assert collect_sorted_rows(
        warehouse.read(tables.BRANCH_RECORDS), "record_index", "name"
    ) == [(1, None), (2, None), (3, " NA")]


def test_large_file_is_fully_parsed_across_partitions(spark):
    large_csv = "name,notes\n" + "".join(f'{i},"a\n""b"""\n' for i in range(1, 100_001))
    records_df = branch_files.parse_file_records(
        make_files_df(spark, large_csv, f'name\n"{'""x' * 300_000}"')
    )
    correctly_indexed_df = records_df.filter(
        "file_id = 0 AND name = CAST(record_index AS STRING)"
    )
    partition_sizes = [
        row["count"]
        for row in correctly_indexed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 25_000
    assert collect_sorted_rows(records_df.filter("file_id = 1"), "name") == [
        ('"x' * 300_000,)
    ]


def test_types_are_inferred_from_every_record(spark):
    text = f"a,b,c,d,e,f,g\nTRUE,+1,1.,{'9' * 19}, 1,true,NA\nfalse,-20,-.5e-3,1,2,1"
    profile = collect_sorted_rows(
        branch_files.profile_file_schemas(make_files_df(spark, text, "Only Header"))
    )
    assert [row[-1] for row in profile[:7]] == [
        "boolean",
        "integer",
        "double",
        "double",
        "string",
        "string",
        "empty",
    ]
    assert profile[7] == (1, 1, "only_header", 0, 0, "empty")


def test_publish_is_idempotent_and_skips_invalid_files(spark, warehouse):
    files_df = make_files_df(
        spark, "type,name\ndog,Rex\nbird,Tweet", "type\nbird", "name\nRex", "type", '"'
    )
    staged_df = deliveries.stage_branch_records(
        warehouse, branch_files.parse_file_records(files_df)
    )
    for _ in range(2):
        validation_df = deliveries.validate_and_publish_branch_files(
            warehouse, files_df, staged_df
        )
    assert [row[2:4] for row in collect_sorted_rows(validation_df)] == [
        ("passed", 1),
        ("failed", 0),
        ("failed", 1),
        ("failed", 0),
        ("rejected", None),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.VALIDATED_BRANCH_STAYS), "file_id", "name"
    ) == [(0, "Rex")]


def test_skipped_species_filter_logs_warning(spark, warehouse, caplog):
    deliveries.stage_branch_records(
        warehouse, branch_files.parse_file_records(make_files_df(spark, "name\nRex"))
    )
    assert "no species column" in caplog.text
