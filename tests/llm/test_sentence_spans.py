"""Test sentence span deduplication against a sequential reference implementation."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    generate_text,
    read_docs,
    make_texts_df,
    with_conflicting_columns,
    split_words,
)
from tillsift.llm.queries import deduplicated_texts
from tillsift.llm.sentence_spans import (
    SpanConfig,
    remove_duplicate_spans,
    split_sentences,
)


def reference_span_removal(texts, config: SpanConfig = SpanConfig()) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        sentences, duplicate_indices = split_sentences(text), set()
        words = [tuple(split_words(sentence)) for sentence in sentences]
        for start in (start for start in range(len(words)) if words[start]):
            for end in range(start + 1, len(words) + 1):
                span = tuple(words[start:end])
                required_words = (
                    config.min_words
                    if len(span) >= config.sentences
                    else config.enough_words
                )
                if sum(map(len, span)) >= required_words:
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        deduplicated.append(
            "".join(s for i, s in enumerate(sentences) if i not in duplicate_indices)
        )
    return deduplicated


def test_sentence_splitting_is_lossless():
    sentences = [
        " It is 3.5 m. ",
        'He said "go!"  ',
        "A line\n\n",
        "中。",
        "Why?! ",
        "end",
    ]
    assert split_sentences("".join(sentences)) == sentences


def test_keeps_first_occurrence_and_removes_duplicates(spark):
    passage, (a, b, c) = generate_text(0, 56), (
        generate_text(seed, 40) for seed in (1, 2, 3)
    )
    short_span = "Yes. No. Maybe so."
    respaced = passage.replace(" ", " \t")
    texts = [
        f"{short_span} {a} {passage}",
        f"{b} {respaced} {short_span} {c}\n{c}",
        passage,
    ]
    rows = sorted(remove_duplicate_spans(make_texts_df(spark, *texts)).collect())
    assert [row.text for row in rows] == [texts[0], f"{b} {short_span} {c}\n", ""]
    assert [row.n_removed_sentences for row in rows] == [0, 12, 7]
    assert [texts[1][span.start : span.end] for span in rows[1].removed] == [
        f"{respaced} ",
        c,
    ]
    assert rows[1].n_removed_chars == len(texts[1]) - len(rows[1].text)


def test_detects_unpunctuated_duplicates_over_fifty_words(spark):
    def generate_unpunctuated(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words).replace(".", "")

    passages = [generate_unpunctuated(seed, 51) for seed in range(100)]
    texts = [
        f"{generate_unpunctuated(1000 + n, n % 23)} {passage} {generate_unpunctuated(2000 + n, n % 17)}"
        for n, passage in enumerate(2 * passages)
    ]
    assert all("".join(split_sentences(text)) == text for text in texts)
    rows = sorted(remove_duplicate_spans(make_texts_df(spark, *texts)).collect())
    assert [row.text for row in rows[:100]] == texts[:100]
    for row, passage in zip(rows[100:], passages, strict=True):
        (removed_text,) = (
            texts[row.doc_id][start:end].strip() for start, end in row.removed
        )
        assert removed_text in passage and len(split_words(removed_text)) >= 20


@pytest.mark.parametrize(
    ("shape", "broadcast_limit"),
    [(SpanConfig(), 10**6), (SpanConfig(2, 1, 10**6), -1)],
    ids=["default, broadcast", "two sentences, shuffled"],
)
def test_span_removal_matches_reference(spark, settings, shape, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit)})
    rng = Random(5)
    sentences = [
        f"{' '.join('w\xe9' * n)}{end}" for n in (1, 2, 4, 11) for end in (". ", "\n")
    ]
    texts = ["".join(rng.choices(sentences, k=rng.randrange(12))) for _ in range(200)]
    actual = collect_by_id(
        remove_duplicate_spans(make_texts_df(spark, *texts), shape), "text"
    )
    assert actual == dict(enumerate(reference_span_removal(texts, shape)))


def test_edge_case_rows(odd_docs):
    deduplicated_df = remove_duplicate_spans(
        with_conflicting_columns(odd_docs, "removed", "first", "end")
    )
    expected = Counter(
        (doc.doc_id, "" if doc.doc_id == 10 else doc.text) for doc in EDGE_CASE_DOCS
    )
    assert (
        Counter(map(tuple, deduplicated_df.select("doc_id", "text").collect()))
        == expected
    )


def test_empty_table(no_docs):
    assert remove_duplicate_spans(no_docs).count() == 0


def test_query_matches_reference(spark, larger_sample):
    docs = sorted(read_docs(larger_sample))
    actual = collect_by_id(deduplicated_texts(spark, larger_sample), "text")
    assert [actual[doc.doc_id] for doc in docs] == reference_span_removal(
        doc.text for doc in docs
    )
