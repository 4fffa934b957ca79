"""Test for memory growth: Spark reuses Python workers, so retained memory persists across stages."""

import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from string import ascii_lowercase

import psutil
import pyarrow as pa

from tillhouse.llm.batches import split_words, iter_slices
from tillhouse.llm.tokens import TextEncoder, read_tokenizer


def run_in_subprocess(task):
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        return executor.submit(task).result()


def resident_mb():
    return psutil.Process().memory_info().rss / 2**20


def random_texts(n_texts, n_words):
    # The words are random, so nearly all of them are distinct.
    rng = random.Random(24)
    return pa.array(
        " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(n_words))
        for _ in range(n_texts)
    )


def growth_from_later_encoders():
    texts, rss_samples = random_texts(100, 1000), []
    for _ in range(8):
        TextEncoder(read_tokenizer("byte_bpe_50k.json")).encode(texts)
        pa.default_memory_pool().release_unused()
        rss_samples.append(resident_mb())
    return rss_samples[-1] - rss_samples[2]


def test_repeated_encoder_creation_does_not_leak_memory():
    assert run_in_subprocess(growth_from_later_encoders) < 40


def growth_from_a_large_batch():
    texts = pa.concat_arrays([random_texts(500, 1000)] * 3)
    split_words(texts[:1])
    pa.default_memory_pool().release_unused()
    baseline_rss = resident_mb()
    for batch_slice in iter_slices(texts, 4 << 20):
        split_words(texts[batch_slice])
    return resident_mb() - baseline_rss


def test_worker_releases_memory_after_batch():
    assert run_in_subprocess(growth_from_a_large_batch) < 12
