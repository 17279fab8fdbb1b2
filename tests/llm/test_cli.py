from __future__ import annotations

from tallyhouse.llm.cli import main
from tallyhouse.llm.documents import load_corpus_table


def test_pack_writes_full_length_sequences(spark, small_dir, tmp_path):
    main(["pack", f"--data={small_dir}", f"--output={tmp_path / 'out'}"])
    lengths_df = (
        spark.read.parquet(str(tmp_path / "out")).selectExpr("length(ids)").distinct()
    )
    assert lengths_df.collect() == [(4 * 2048,)]


def test_shard_writes_one_directory_per_shard(spark, small_dir, tmp_path):
    output = tmp_path / "out"
    main(
        [
            "shard",
            f"--data={small_dir}",
            f"--output={output}",
            f"--map={tmp_path}",
            "--shards=3",
        ]
    )
    assert len(list(output.glob("shard=*"))) == 3
    docs_df = load_corpus_table(spark, small_dir, "documents")
    assert spark.read.parquet(str(output)).count() == docs_df.count()


def test_corpus_verifies_against_its_own_manifest(spark, small_dir, tmp_path):
    data_arg = f"--data={small_dir}"
    manifest = tmp_path / "manifest"
    output = tmp_path / "out"
    main(["build-manifest", data_arg, f"--output={manifest}"])
    main(["verify", data_arg, f"--manifest={manifest}", f"--output={output}"])
    ((root, verified),) = (
        spark.read.parquet(str(output))["root", "verified"].distinct().collect()
    )
    assert verified and root in (manifest / "manifest.json").read_text()


def test_find_missing_and_compare_manifests_detect_removed_document(
    spark, small_dir, tmp_path
):
    docs_df = load_corpus_table(spark, small_dir, "documents")
    (removed_id,) = docs_df.select("doc_id").first()
    docs_df.filter(f"doc_id != {removed_id}").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    old, new, missing, changes = (
        tmp_path / name for name in ("old", "new", "missing", "changes")
    )
    main(["build-manifest", f"--data={small_dir}", f"--output={old}"])
    main(["build-manifest", f"--data={tmp_path}", f"--output={new}"])
    main(
        [
            "find-missing",
            f"--data={tmp_path}",
            f"--manifest={old}",
            f"--output={missing}",
        ]
    )
    main(["compare-manifests", f"--old={old}", f"--new={new}", f"--output={changes}"])
    assert spark.read.parquet(str(missing)).select("doc_id").collect() == [
        (removed_id,)
    ]
    assert spark.read.parquet(str(changes)).collect() == [(removed_id, 0, 1, "removed")]


def test_filter_quality_uses_saved_ranker(spark, small_dir, tmp_path):
    data_arg = f"--data={small_dir}"
    ranker = tmp_path / "ranker"
    output = tmp_path / "out"
    main(["fit-quality", data_arg, f"--output={ranker}"])
    main(
        [
            "filter-quality",
            data_arg,
            f"--ranker={ranker}",
            "--reject-share=0.5",
            f"--output={output}",
        ]
    )
    docs_df, labels_df = (
        load_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    filtered_df = spark.read.parquet(str(output))
    assert (
        filtered_df.columns == docs_df.columns
        and 0.5 <= filtered_df.count() / docs_df.count() < 0.6
    )
    assert filtered_df.join(labels_df, "doc_id").filter("quality = 0").isEmpty()
