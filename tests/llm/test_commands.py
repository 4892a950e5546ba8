import pytest

from perkline.llm import cli, queries, tokens, warc
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

# The password is a dummy test value.
TEXTS = [
    generate_text(1, 40),
    generate_text(1, 40),
    f"{generate_text(2, 40)} under the MIT license password=not-a-real-one",
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Write one Parquet table with document, benchmark, page and embedding columns and return its path."""
    path = str(tmp_path_factory.mktemp("commands") / "table")
    df = spark.createDataFrame(
        list(enumerate(TEXTS)), "doc_id long, text string"
    ).coalesce(1)
    id_exprs = [f"doc_id AS {name}" for name in ("item_id", "page_id", "vec_id")]
    extra_exprs = [
        "'aa' AS lang",
        "if(doc_id = 2, 'b=c', 'a') AS source",
        "text AS html",
        "string(doc_id) AS url",
    ]
    df.selectExpr(
        "*", *id_exprs, *extra_exprs, "array(1D, doc_id div 2) AS embedding"
    ).write.parquet(path)
    return path


@pytest.fixture
def run(spark, table, tmp_path):
    def run_command(name, *options, source=table):
        cli.execute(
            spark, cli.parse_options([name, source, str(tmp_path / name), *options])
        )
        return str(tmp_path / name)

    return run_command


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        ("languages", "doc_id lang_pred", [(0, "aa"), (1, "aa"), (2, "aa")]),
        ("near-duplicates", "doc_id text", [(0, TEXTS[0]), (2, TEXTS[2])]),
        ("overlaps --benchmark {table}", "doc_id item_id", [(0, 0), (1, 0), (2, 2)]),
        ("mix --weights b=c=1 --max-epochs 2", "doc_id text", [(2, TEXTS[2])] * 2),
        (
            "repeats --min-bytes 30",
            "doc_id string(kept)",
            [(0, TEXTS[0]), (1, ""), (2, TEXTS[2])],
        ),
        ("vectors", "vec_id component_id", [(0, 0), (1, 0), (2, 2)]),
        ("licenses", "doc_id label start", [(2, "mit", 40)]),
        (
            "secrets --ledger {folder}/ledger --keys url",
            "url findings[0].kind",
            [("2", "assign")],
        ),
    ],
)
def test_command_writes_output_table(
    spark, run, table, tmp_path, command, columns, expected
):
    output_path = run(
        *(arg.format(table=table, folder=tmp_path) for arg in command.split())
    )
    assert_same_rows(
        spark.read.parquet(output_path).selectExpr(*columns.split()), expected
    )


def test_archives_are_written_and_merged(spark, run):
    records = warc.read_archives(spark, run("merge-archives", source=run("archive")))
    assert_same_rows(
        records.select("page_id", "record_type"),
        [(0, "revisit"), (1, "response"), (2, "response")],
    )


def test_tokens_command_writes_output_and_refuses_to_overwrite(spark, run):
    command = (
        "tokens",
        "--tokenizer",
        tokens.resolve_tokenizer_path(queries.TOKENIZER),
        "--end-id",
        "7",
    )
    assert tokens.read_documents(spark, run(*command), [2]).first().ids[-1] == 7
    with pytest.raises(FileExistsError):
        run(*command)
