import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import exchange
from reelwise.llm.texts import Texts, segment_ids
from tests.llm.corpora import create_documents_df
from tests.support import rows

INTEGERS = st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(
        st.lists(st.tuples(INTEGERS, st.integers(-3, 300)), min_size=1), min_size=1
    )
)
def test_pack_unpack_round_trip(batches):
    payloads = [exchange.pack(*np.array(batch, np.int64).T) for batch in batches]
    assert list(map(tuple, exchange.unpack(*payloads).T.tolist())) == sum(batches, [])


@given(st.lists(st.text(" \nab\0é", max_size=30), min_size=1))
def test_fingerprints_match_iff_words_are_equal(texts):
    expected = [word for text in texts for word in text.encode().split()]
    words = Texts.of(pa.array(["skipped", *texts])[1:]).words()
    assert list(words.texts(np.arange(len(words.starts)))) == expected
    assert (
        len(set(zip(expected, words.fingerprints())))
        == len(set(expected))
        == len(set(words.fingerprints()))
    )


def test_relayed_shuffle_limits_task_fan_out_and_preserves_records(spark, tiny_tasks):
    router = exchange.ShuffleRouter(spark, n_keys=500)
    values = np.arange(5000)
    messages = router.parcels(values % 500 - 7, values)
    assert len(messages) == 8
    routed_rows = router.relayed(spark.createDataFrame(pa.table(messages))).collect()
    actual = sorted(
        (value, row.key)
        for row in routed_rows
        for value in exchange.unpack(bytes(row.payload))[0]
    )
    assert actual == [(value, value % 500 - 7) for value in values]


def test_finds_hot_key_occurrences_without_bucket_skew(spark, tiny_tasks, monkeypatch):
    def extract_occurrences(texts):
        words = texts.words()
        return (
            segment_ids(words.bounds),
            words.fingerprints(),
            words.starts - texts.bounds[segment_ids(words.bounds)],
        )

    shuffle_inputs = []
    original_per_key = exchange.per_key
    monkeypatch.setattr(
        exchange,
        "per_key",
        lambda df, *args: original_per_key(shuffle_inputs.append(df) or df, *args),
    )
    docs_df = create_documents_df(
        spark, [f"hot {doc_id % 2999:04d} own{doc_id}" for doc_id in range(3000)]
    ).repartition(12)
    actual = rows(
        exchange.find_repeated_occurrences(docs_df, extract_occurrences, expected=9000)
    )
    assert actual == [
        (doc_id, [0, 4] if doc_id % 2999 == 0 else [0]) for doc_id in range(3000)
    ]

    shuffle_rows = shuffle_inputs[0].collect()
    bucket_sizes = np.bincount(
        [row.key for row in shuffle_rows],
        [exchange.unpack(bytes(row.payload)).shape[1] for row in shuffle_rows],
    )
    assert bucket_sizes.sum() == 9000 and bucket_sizes.max() < 1500
