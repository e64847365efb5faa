import pyarrow.parquet as pq
import pytest

from logtide.sources.archive import table_path
from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_text, read_table_rows
from tests.support import make_arrow_table

TABLES = {
    "documents": ", ".join(
        [
            "doc_id bigint, text string, lang string",
            *(f"{name} int" for name in CONFLICTING_COLUMN_NAMES),
        ]
    ),
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Synthetic test data; the credential is fake.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n",
    "\n",
    "one",
    "ONE",
    "Two\x0bWords",
    "ÉCOLE İSTANBUL ΟΔΟΣ 😀 é\x00\x1c\xa0 ",
    "école İSTANBUL ΟΔΟΣ 😀 é\x00\x1c\xa0 ",
    "😀 <|endoftext|> Token: 'abcdefgh12' under the MIT license, CC-BY-NC",
    *(
        f"\t A line that three documents SHARE\r\n{n}\na line that three documents share"
        for n in range(3)
    ),
    "x" * 20_000,
    generate_text("very long", 100_000),
]


def write_tables(folder, **tables):
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, small_archive):
    """The sample corpus extended with edge-case texts, null labels and null or duplicate benchmark items."""
    edge_case_docs = [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    benchmark_items = read_table_rows(small_archive, "benchmark")
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=read_table_rows(small_archive) + edge_case_docs,
        labels=read_table_rows(small_archive, "labels")
        + [(-1, None), (-2, 0), (10**9, 1)],
        benchmark=benchmark_items + benchmark_items[:9] + [(-1, None), (-2, "?!")],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"))
