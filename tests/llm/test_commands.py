import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playmart.llm.commands import main
from playmart.llm.queries import default_tokenizer_file
from tests.llm.support import generate_text


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name: str, **columns: list) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, *args: str) -> str:
        assert main([command, *args, "--output", str(tmp_path / command)]) == 0
        return str(tmp_path / command)

    return run_command


def column(path: str, name: str) -> list:
    return pq.read_table(path)[name].to_pylist()


def test_commands_chain_from_pages_to_tokens(run, stored, tmp_path):
    texts = [
        generate_text(1, 100),
        f"{generate_text(1, 100)} more",
        generate_text(2, 100),
        generate_text(3, 100),
    ]
    urls = [
        "http://A.example/1",
        "http://a.example/2",
        "http://a.example/3",
        "not a url",
    ]
    pages = stored(
        "pages", page_id=[1, 2, 3, 4], url=urls, html=[f"<p>{text}" for text in texts]
    )
    benchmark = stored("benchmark", item_id=[1], text=[generate_text(2, 12)])
    weights = stored("weights", source=["a.example"], weight=[1.0])

    deduplicated = run("dedup-texts", run("extract", pages), "--threshold", "0.9")
    mixed = run(
        "mix",
        run("decontaminate", deduplicated, benchmark),
        weights,
        "--budget-share",
        "1.5",
    )
    run("write-tokens", mixed, str(tmp_path / "tokens"), default_tokenizer_file())

    tokenizer = Tokenizer.from_file(default_tokenizer_file().removeprefix("file://"))
    expected = [*tokenizer.encode(texts[0], add_special_tokens=False).ids, 0]
    assert column(run("read-tokens", str(tmp_path / "tokens")), "ids") == [expected] * 3


def test_annotation_commands(run, stored):
    texts = ["released under the MIT license", "ganz ohne Erlaubnis"]
    documents = stored("documents", doc_id=[1, 2], text=texts, lang=["en", "de"])
    annotated = run("scan-licenses", run("identify-language", documents, documents))
    actual = zip(
        column(annotated, "lang_pred"), map(bool, column(annotated, "licenses"))
    )
    assert sorted(actual) == [("de", False), ("en", True)]

    vectors = stored(
        "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0], [2.0, 0], [0, 1.0]]
    )
    assert sorted(column(run("dedup-vectors", vectors), "component_id")) == [1, 1, 3]


def test_chat_and_warc_commands(run, stored, tmp_path):
    # The turn and the page are synthetic.
    turns = stored("turns", conv_id=[1], turn=[0], role=["bot"], text=["Hi."])
    (spans,) = column(run("format-chats", turns, "--trained-role", "bot"), "loss_spans")
    assert [span["length"] for span in spans] == [3]

    pages = stored("pages", page_id=[1], url=["http://a.example/"], html=["<p>Hi."])
    run("write-warc", pages, str(tmp_path / "archive"))
    assert column(run("read-warc", str(tmp_path / "archive")), "payload") == [b"<p>Hi."]
