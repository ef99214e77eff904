"""Test the secret-scanning automata against Python's ``re``. All credentials here are fake."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from fleetwright.llm import queries
from fleetwright.llm.automata import compile_patterns

# Fake credential fragments to concatenate at random.
TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "AKIA",
        "Bearer ",
        "eyJ",
        ".eyJ",
        ".",
    ),
    *(
        "=",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "ghp_",
        "xoxb-",
        "-----BEGIN ",
    ),
    *("PRIVATE KEY-----", "0123456789", "abcdef", "EXAMPLE0", "MADEUP0000000000"),
]


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,3}(b|ca?)+", "(?i:A)[^b]{2,}|", "(a*)*.{2}"]
)
def test_forward_and_reverse_dfas_match_python_regex(pattern):
    forward_dfa, reverse_dfa = (
        compile_patterns([pattern], backwards=reverse) for reverse in (False, True)
    )
    for text in (
        bytes(letters) for size in range(7) for letters in product(b"abc", repeat=size)
    ):
        matches = bool(re.fullmatch(pattern.encode(), text))
        assert (len(text) in forward_dfa.match_ends(text, 0)) == matches
        assert (len(text) in reverse_dfa.match_ends(text[::-1], 0)) == matches


def test_dfas_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).accepts) == 5
    assert len(compile_patterns(["a+|aa+|a(aa)*"]).accepts) == 3


def test_lane_states_are_corrected_for_non_synchronising_dfa():
    parity_dfa = compile_patterns(["(b*ab*a)*b*"])
    data = np.random.default_rng(0).choice(np.frombuffer(b"ab", np.uint8), 5000)
    assert (
        parity_dfa.accepts[parity_dfa.run(data)]
        == (np.cumsum(data == ord("a")) % 2 == 0)
    ).all()
