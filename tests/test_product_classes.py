"""Product classes are taken from stored sums per product."""

from varejo.catalog import JOBS


def test_lines_are_summed_once(spark, data_root):
    """The sums are used twice: for the classes and for the rows that get one."""
    classes = JOBS["product_abc"](spark, f"{data_root}/sf0.001")
    assert not [f for f in classes.inputFiles() if "sales_items" in f]
