"""Tests for erasure when the set of erased identifiers is too large to broadcast."""

from idweave.operators.erasure import write_links_excluding_erased
from tests.support import bag, make_df, link, make_links_df


def test_links_without_erased_identifiers_are_copied_without_shuffle(
    spark, tmp_path, looked_up
):
    retained_links = [link(f"n={i}", f"m={i}") for i in range(5000)] + [
        link("n=1", (None, None))
    ] * 2
    links_df = make_links_df(
        spark, [*retained_links, link("n=gone", "m=1"), link(("m", None), "n=gone")]
    )
    erased_df = make_df(spark, [("n::gone",)], "node")
    output_dir = str(tmp_path / "copy")
    write_links_excluding_erased(links_df, erased_df, output_dir)
    assert sum(looked_up) < 500
    assert bag(spark.read.parquet(output_dir)) == bag(
        make_links_df(spark, retained_links)
    )
