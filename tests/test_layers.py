import pytest

from spreadbook.functions.text import clean_cell


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_cells_decode_references_in_one_pass_and_trim_all_white_space(spark):
    cells = ["\t a &amp;lt; b\n", "Caf&eacute; &#233;&#xE9; &copy;", "&unknown; & co", "&nbsp;\n", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    found = [r[0] for r in rows.orderBy("i").select(clean_cell(rows["c"])).collect()]
    assert found == ["a &lt; b", "Café éé ©", "&unknown; & co", None, None]
