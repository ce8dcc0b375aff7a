import subprocess
import sys

from pyspark import cloudpickle

from opstally.llm import (
    byte_cnn,
    filter_audit,
    huffman,
    license_scan,
    neighbours,
    packing,
    phrase_counts,
    routing,
    simhash,
    surrogates,
    token_attribution,
    tokenizing,
)


def test_task_code_unpickles_without_package_installed():
    tasks = [
        byte_cnn.ByteCNN,
        filter_audit.PackedCounters("AB"),
        huffman.HuffmanCode,
        license_scan.LicenseMatcher(license_scan.TEMPLATES),
        neighbours._exact_knn,
        packing._make_epoch_fn(0, 8, packing.EvolutionConfig()),
        phrase_counts._index_shards,
        phrase_counts._sum_buckets,
        routing.Router,
        simhash._find_near_pairs,
        simhash.contracted,
        surrogates.SurrogateGenerator(b"key"),
        surrogates.rewrite_text,
        token_attribution._attribute_batch,
        tokenizing.BroadcastEncoder,
    ]
    unpickle_script = "import pickle, sys; sys.modules['opstally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(tasks),
        check=True,
    )


def test_job_cli_help_lists_output_option():
    command = [sys.executable, "-m", "opstally.llm", "stored_token_ids", "--help"]
    assert "--output" in subprocess.check_output(command, text=True)
