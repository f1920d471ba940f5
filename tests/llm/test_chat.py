import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from playmart.llm.chat import format_conversations
from playmart.llm.chat_audit import digest_conversations
from tests.llm.support import generate_text, read_stored_rows, table
from tests.support import collect_multiset, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_edge_case_turns() -> list[tuple]:
    """Generate synthetic turns with nulls, ties, duplicates and control token fragments."""
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<|nl|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", None, "a\nb", "<|nl|>", "<\\"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(30)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for _ in range(400)
    ]
    return [*rows, *rows[:20], (99, 0, "assistant", generate_text(0, 100_000))]


def expected_digests(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[conv_id, len(turns), transcript_hash, len(loss_text), loss_hash] += 1
    return digests


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    # Synthetic conversation.
    rows = [
        (1, 2, "assistant", "<|im_end|>"),
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Yes"),
    ]
    [(text, spans)] = collect_tuples(
        format_conversations(table(spark, TURN_SCHEMA, rows)), "text", "loss_spans"
    )
    assert text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [text[span["start"] :][: span["length"]] for span in spans] == [
        "Yes",
        "<\\|im_end|>",
    ]


@pytest.mark.parametrize("max_turns", [2_048, 12])
def test_all_turns_round_trip(spark, max_turns):
    rows = generate_edge_case_turns()
    formatted = format_conversations(
        table(spark, TURN_SCHEMA, rows), max_turns_per_part=max_turns
    )
    assert collect_multiset(
        digest_conversations(formatted).drop("formatted_chars")
    ) == expected_digests(rows)
    texts = [text for (text,) in collect_tuples(formatted, "text")]
    assert (
        max(text.count("<|im_start|>") + text.count("<|im_sep|>") for text in texts)
        <= max_turns
    )


def test_splits_long_conversation_by_byte_limit(spark):
    # Synthetic turns; the fourth exceeds the per-part byte limit on its own.
    rows = [
        (1, n, "assistant", generate_text(n, 3_000 if n == 3 else 10 * n))
        for n in range(40)
    ]
    formatted = format_conversations(
        table(spark, TURN_SCHEMA, rows), max_bytes_per_part=5_000
    )
    assert collect_multiset(
        digest_conversations(formatted).drop("formatted_chars")
    ) == expected_digests(rows)
    parts = sorted(collect_tuples(formatted, "part", "n_parts", "text"))
    assert [part[:2] for part in parts] == [(n, len(parts)) for n in range(len(parts))]
    assert (
        max(sum(map(len, text.split("<|im_sep|>")[1:])) for *_, text in parts) <= 5_000
    )


def test_tied_turns_sort_by_full_role_and_text_and_preserve_bom(spark):
    # Synthetic turns with the same turn number and a long common prefix in the text or role.
    prefix = f"\N{ZERO WIDTH NO-BREAK SPACE}{generate_text(1, 60)}"
    rows = [(1, 0, "assistant", f"{prefix} {n}") for n in range(50)]
    rows += [(1, 0, f"{prefix} {n}", f"{99 - n}") for n in range(50)]
    formatted = format_conversations(
        table(spark, TURN_SCHEMA, rows), max_turns_per_part=7
    )
    assert collect_multiset(
        digest_conversations(formatted).drop("formatted_chars")
    ) == expected_digests(rows)


def test_sample_conversations_round_trip_without_arrow_udfs(spark, sample_dir):
    rows = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    digests = digest_conversations(
        format_conversations(table(spark, TURN_SCHEMA, rows))
    )
    assert collect_multiset(digests.drop("formatted_chars")) == expected_digests(rows)
    assert "Arrow" not in digests._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert (
        digest_conversations(format_conversations(table(spark, TURN_SCHEMA))).count()
        == 0
    )
