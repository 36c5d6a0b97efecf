import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# Synthetic URLs that cover edge cases of the listed rules.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://net",
    "http://planet/",
    "HTTP://Shop.EXAMPLE.net/en/x?u=http://a.org/fr/",
    "http://notexample.net/en/",
    "http://example.net/EN/",
    "http://example.com?/de/",
    "http://example.com:80/de/",
    "http://example.com/de/99999999999999999999999#x",
    "a\nb://x.org/fr/\nmore",
]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write edge-case tables, including multi-line licence phrases and a passage duplicated in two documents."""
    folder = tmp_path_factory.mktemp("odd-texts")
    shared_passage = generate_text(2, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {shared_passage} b",
        f"{shared_passage}\tc",
        "UNDER the\nmit_license; cc-by-nc cc by nc é cc by ncé",
    ]
    tables = {
        "documents": {
            "doc_id": range(-3, len(texts) - 3),
            "text": texts,
            "lang": [None, *["en"] * (len(texts) - 1)],
        },
        "pages": {"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS},
        "labels": {"doc_id": [1], "quality": [0], "toxic": [0]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(data_dir):
    return lambda name: pq.read_table(
        os.path.join(data_dir, f"{name}.parquet")
    ).to_pylist()
