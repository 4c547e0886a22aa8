"""Workbook jobs: scanning a folder of upload workbooks, and writing print sheets."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costflow.functions import domain
from costflow.functions.numeric import cents
from costflow.operators.ordering import global_rank


def xlsx_scan(spark: SparkSession, folder: str, contract) -> DataFrame:
    """Rows of every ``*.xlsx`` in ``folder``: first sheet, row 1 as header, cells as text.

    ``contract`` is a header contract (column, header, required, default); the columns
    are named by it. Adds ``source_file`` and ``row_no``; empty rows are skipped. A
    workbook cannot be split, so the parallelism is one task per group of files.
    """
    cols = [c for c, *_ in contract]
    by_header = {h: c for c, h, *_ in contract}
    schema = "source_file string, row_no int, " + ", ".join(f"{c} string" for c in cols)

    def parse(batches):
        from costflow.sources.xlsx import read_first_sheet

        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [by_header.get(h) for h in rows[0][1]]
                for rn, cells in rows[1:]:
                    rec = {c: None for c in cols}
                    for j, v in enumerate(cells):
                        if j < len(header) and header[j] is not None:
                            rec[header[j]] = v
                    if all(rec[c] is None for c in cols):
                        continue
                    rec["source_file"] = os.path.basename(path)
                    rec["row_no"] = rn
                    out.append(rec)
            yield pd.DataFrame(out, columns=["source_file", "row_no", *cols])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    return files.mapInPandas(parse, schema)


SHEET_HEADER = ("订单号", "客户姓名", "订单日期", "金额", "产品详情", "二维码")  # order id, customer, date, amount, details, QR code


def label_sheet_export(orders: DataFrame, labels: DataFrame | None, out_dir: str, rows_per_file: int = 1000) -> DataFrame:
    """Write print workbooks of orders with their label images, one per shard; return the manifest.

    Orders are ranked by order date (newest first) then id and cut into consecutive
    shards of ``rows_per_file``. Each shard is written by one task, so a task holds at
    most ``rows_per_file`` orders. A missing label is shown as the text
    ``二维码: {order_id}``.
    """
    o = orders.select(
        "order_id",
        "customer_name",
        F.col("order_date").cast("string").alias("order_date"),
        F.concat(F.lit("¥"), F.format_string("%.2f", cents("amount"))).alias("amount_text"),
        "product_details",
    )
    ranked = global_rank(o, [F.col("order_date").desc_nulls_last(), F.col("order_id").asc_nulls_first()])
    ranked = ranked.withColumn("shard", F.floor((F.col("rank") - 1) / rows_per_file).cast("long"))
    if labels is not None:
        ranked = ranked.join(labels.select("order_id", "png"), "order_id", "left")
    else:
        ranked = ranked.withColumn("png", F.lit(None).cast("binary"))

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        from costflow.sources.xlsx import write_workbook

        pdf = pdf.sort_values("rank")
        shard = int(pdf["shard"].iloc[0])
        rows, images = [], []
        for i, r in enumerate(pdf.itertuples(index=False)):
            png = r.png
            has = png is not None and not (isinstance(png, float) and pd.isna(png))
            rows.append([r.order_id, r.customer_name, r.order_date, r.amount_text, r.product_details,
                         None if has else f"{domain.MISSING_LABEL_TEXT}{r.order_id}"])
            if has:
                images.append((i, 5, bytes(png)))
        data = write_workbook(list(SHEET_HEADER), rows, images=images, row_height_pt=62)
        path = os.path.join(out_dir, f"labels_{shard:06d}.xlsx")
        os.makedirs(out_dir, exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
        return pd.DataFrame([{"shard": shard, "rows": len(pdf), "first_order_id": pdf["order_id"].iloc[0],
                              "last_order_id": pdf["order_id"].iloc[-1], "path": path}])

    return ranked.groupBy("shard").applyInPandas(
        write, "shard long, rows long, first_order_id string, last_order_id string, path string"
    )
