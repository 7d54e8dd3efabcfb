"""CSV extracts: positional typed reads, rejects, and a round trip against Parquet."""

import pandas as pd
import pytest
from strata.schemas import SOURCE_ORDER
from strata.sources import TooManyRejects, load_extract

# Made-up customer extract: CRLF endings, a header in other case, no final
# newline, kept quotes and spaces, a non-numeric id, a short row, a surplus
# field and an impossible date.
CUSTOMERS = ("CST_ID,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
             "1,AW1, Ada ,Lovelace,M,F,2020-01-01\r\n"
             "x2,AW2,Bo,B,S,M,2020-01-02\r\n"
             "3,AW3,Cy\r\n"
             "4,AW4,Di,D,S,M,2020-01-03,extra\r\n"
             "5,AW5,\"Ed\",E,,,\r\n"
             "6,AW6,Fa,F,M,F,2020-02-30")


def test_positional_read_sets_bad_rows_aside(spark, tmp_path):
    path = tmp_path / "cust_info.csv"
    path.write_bytes(CUSTOMERS.encode())
    rows, rejects = load_extract(spark, str(path), "crm_cust_info")
    got = sorted((r["cst_id"], r["cst_firstname"], r["cst_gndr"]) for r in rows.collect())
    assert got == [(1, " Ada ", "F"), (5, '"Ed"', None)]
    assert rejects.count() == 4
    with pytest.raises(TooManyRejects):
        load_extract(spark, str(path), "crm_cust_info", max_errors=3)


def _write_csv(df, path):
    """Write a table as an unquoted CSV extract with CRLF line ends and no final newline."""
    pdf = df.toPandas()
    lines = [",".join(pdf.columns)]
    for rec in pdf.itertuples(index=False):
        cells = []
        for v in rec:
            if v is None or pd.isna(v):
                cells.append("")
            elif hasattr(v, "strftime"):
                cells.append(v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "hour") else v.isoformat())
            else:
                cells.append(str(int(v)) if isinstance(v, float) else str(v))
        lines.append(",".join(cells))
    path.write_bytes("\r\n".join(lines).encode())
