"""Tests that task functions are pickled by value, so executors do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from blockreach.llm import crowded_keys, edit_join, imatch, perplexity, repeats


def test_task_functions_unpickle_without_package_installed():
    functions = [
        repeats._scan,
        perplexity._lookup_counts,
        perplexity._compute_scores,
        edit_join._verify_candidates,
    ]
    functions += [crowded_keys._hash_projections, imatch._compute_fingerprints]
    unpickle_script = "import pickle, sys; sys.modules['blockreach'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(functions),
        check=True,
    )
