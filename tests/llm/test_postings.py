import numpy as np
import pytest

from curbcast.llm.compact_windows import PassageMatchConfig, extend_and_verify_seeds
from curbcast.llm.postings import Postings

RULE = PassageMatchConfig()


@pytest.mark.parametrize("distinct", [30, 2**32])
def test_candidates_include_every_source_covering_a_requested_word(distinct):
    rng = np.random.default_rng(0)
    target = rng.integers(distinct, size=120).astype(np.uint32)
    sources = []
    for source_idx in range(150):
        source = target
        for pos, n_deleted, n_inserted in rng.integers([110, 20, 20], size=(3, 3)):
            n_inserted = n_deleted if source_idx % 2 else n_inserted
            source = np.r_[
                source[:pos],
                rng.integers(2**32, size=n_inserted),
                source[pos + n_deleted :],
            ]
        sources.append(source.astype(np.uint32))
    covered = np.zeros((len(sources), 124), bool)
    for word_mask, source in zip(covered, sources):
        seeds = np.argwhere(target[:, None] == source).tolist()
        for start, stop, *_ in extend_and_verify_seeds(target, source, seeds, RULE):
            word_mask[start : stop + 4] = True
    postings = Postings(sources, RULE)
    for word_idx, requested_mask in enumerate(np.eye(124, dtype=bool)):
        candidates = set(
            postings.possible_sources(target, range(120), requested_mask, 140)
        )
        assert (
            set()
            < set(np.flatnonzero(covered[:140, word_idx]))
            <= candidates
            <= set(range(140))
        )


def test_prunes_sources_below_similarity_threshold_despite_high_shingle_overlap():
    target = np.arange(61, dtype=np.uint32)
    sources = [
        np.where((target > 25) & (target < 35), target + 100 * n, target)
        for n in range(1, 200)
    ]
    candidates = Postings(sources, RULE).possible_sources(
        target, [0, 60], np.ones(65, bool), 199
    )
    assert not list(candidates)
