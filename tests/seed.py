"""Small hand-made tables: the seed items, BOM, default rules and sales template."""

import datetime as dt

ITEMS_SCHEMA = (
    "id long, item_code string, item_name string, item_category string, unit string, current_stock double, "
    "weighted_avg_price double, total_value double, low_stock_threshold int, warning_stock_threshold int"
)
ITEMS = [
    (1, "RAW001", "铝合金", "原材料", "千克", 700.0, 8.5, 5950.0, 100, 200),
    (2, "RAW002", "钢材", "原材料", "千克", 500.0, 12.0, 6000.0, 100, 200),
    (3, "RAW003", "塑料粒子", "原材料", "千克", 300.0, 15.0, 4500.0, 100, 200),
    (4, "PKG001", "包装盒", "包装", "个", 1000.0, 2.83, 2830.0, 200, 500),
    (5, "PART001", "螺丝", "配件", "个", 2000.0, 0.16, 320.0, 500, 1000),
    (6, "PROD001", "智能手机", "产品", "个", 0.0, 0.0, 0.0, 10, 20),
    (7, "PROD002", "平板电脑", "产品", "个", 0.0, 0.0, 0.0, 10, 20),
]
BOM_SCHEMA = "id long, product_code string, material_code string, required_quantity double, unit string, notes string"
BOM = [
    (1, "PROD001", "RAW001", 0.5, "千克", None),
    (2, "PROD001", "RAW002", 0.3, "千克", None),
    (3, "PROD001", "PKG001", 1.0, "个", None),
    (4, "PROD001", "PART001", 4.0, "个", None),
    (5, "PROD002", "RAW002", 0.8, "千克", None),
    (6, "PROD002", "RAW003", 0.2, "千克", None),
    (7, "PROD002", "PKG001", 1.0, "个", None),
    (8, "PROD002", "PART001", 6.0, "个", None),
]
RULES_SCHEMA = "id long, item_name string, item_type string, default_value double, unit string, description string, is_active boolean"
RULES = [
    (1, "人工费率", "fixed", 60.0, "元/小时", "", True),
    (2, "管理费率", "percentage", 15.0, "%", "", True),
    (3, "运输费率", "percentage", 5.0, "%", "", True),
    (4, "税费", "percentage", 13.0, "%", "", True),
    (5, "其他费用", "fixed", 0.0, "元", "", True),
]
ORDERS_SCHEMA = (
    "order_id string, customer_name string, order_date date, amount double, product_details string, product_code string, "
    "quantity double, created_at timestamp"
)
T = dt.datetime(2024, 1, 20)
ORDERS = [
    ("ORD001", "张三", dt.date(2024, 1, 15), 2000.0, "智能手机 (编码: PROD001)", "PROD001", 1.0, T),
    ("ORD002", "李四", dt.date(2024, 1, 16), 3500.0, "平板电脑 (编码: PROD002)", "PROD002", 1.0, T + dt.timedelta(seconds=1)),
    ("ORD003", "王五", dt.date(2024, 1, 17), 3600.0, "智能手机 (编码: PROD001)", "PROD001", 2.0, T + dt.timedelta(seconds=2)),
    ("ORD004", "张2", dt.date(2024, 1, 18), 2100.0, "智能手机 (编码: PROD001)", "PROD001", 1.0, T + dt.timedelta(seconds=3)),
    ("ORD005", "李3", dt.date(2024, 1, 19), 3200.0, "平板电脑 (编码: PROD002)", "PROD002", 1.0, T + dt.timedelta(seconds=4)),
]


def frames(spark):
    return (
        spark.createDataFrame(ITEMS, ITEMS_SCHEMA),
        spark.createDataFrame(BOM, BOM_SCHEMA),
        spark.createDataFrame(RULES, RULES_SCHEMA),
        spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
    )
