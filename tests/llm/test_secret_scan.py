"""All credentials in this file are synthetic test data."""

import random
import re
import string
from itertools import product

import numpy as np
import pytest
from tunemart.llm import crf


@pytest.mark.parametrize("size", range(1, 9))
def test_viterbi_and_marginals_match_brute_force(size):
    rng = np.random.default_rng(size)
    emissions = rng.normal(size=(3, size))
    transitions = 2 * rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=size)))
    scores = emissions[paths, range(size)].sum(axis=1)
    scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    best_path = paths[
        (scores + transitions[0, paths[:, 0]] + transitions[paths[:, -1], 0]).argmax()
    ]
    assert crf.viterbi(emissions, transitions).tolist() == best_path.tolist()

    marginals, _ = crf.forward_backward(emissions.T[:, :, None], transitions)
    expected = np.einsum(
        "p,pts->ts", np.exp(scores) / np.exp(scores).sum(), np.eye(3)[paths]
    )
    np.testing.assert_allclose(marginals[:, :, 0], expected)


def reference_matches(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(matches, key=lambda span: span[1])
