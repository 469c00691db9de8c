import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, prose, make_arrow_table, write_folder


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write a corpus of edge-case texts with unique document IDs and return its directory."""
    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [
        "a b c a b c d",
        "A b c a b c",
        "x x x x",
        "same\nsame\n \n \nsame\r\n#*$ <b> 5%|",
    ]
    benchmark_texts = [prose(4, 30), "ONE", "école school", "", None, "b c a"]
    return write_folder(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_arrow_table(
            enumerate(texts), doc_id=pa.int64(), text=pa.string()
        ),
        benchmark=make_arrow_table(
            enumerate(benchmark_texts, 8), item_id=pa.int64(), text=pa.string()
        ),
    )


@pytest.fixture(params=["sample", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
