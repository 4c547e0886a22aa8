"""Domain literals that drive business logic. They are data, kept verbatim."""

# Item categories: product, raw material, packaging, component.
PRODUCT = "产品"
RAW_MATERIAL = "原材料"
PACKAGING = "包装"
COMPONENT = "配件"
CATEGORIES = (RAW_MATERIAL, PACKAGING, COMPONENT, PRODUCT)
MATERIAL_CATEGORIES = (RAW_MATERIAL, PACKAGING, COMPONENT)

# Label for a missing category in category summaries ("uncategorised").
UNCATEGORISED = "未分类"

# Default unit ("piece").
DEFAULT_UNIT = "个"

# Default (low, warning) stock thresholds: products, and everything else.
PRODUCT_THRESHOLDS = (10, 20)
DEFAULT_THRESHOLDS = (100, 200)

# Ledger transaction types: receipt in, sales issue out, production issue.
TX_IN = "in"
TX_OUT = "out"
TX_PRODUCTION = "生产出库"

# Cost rule names with a special role: labour rate, management rate, transport rate, tax.
RULE_LABOUR = "人工费率"
RULE_MANAGEMENT = "管理费率"
RULE_TRANSPORT = "运输费率"
RULE_TAX = "税费"
RULE_OTHER = "其他费用"

# Default cost rules (id, name, type, value, unit, description), seeded into an empty rule table.
DEFAULT_RULES = (
    (1, RULE_LABOUR, "fixed", 60.0, "元/小时", "按工时计算的人工成本费率"),
    (2, RULE_MANAGEMENT, "percentage", 15.0, "%", "管理成本费率（占材料成本的百分比）"),
    (3, RULE_TRANSPORT, "percentage", 5.0, "%", "运输成本费率（占材料成本的百分比）"),
    (4, RULE_TAX, "percentage", 13.0, "%", "增值税等税费"),
    (5, RULE_OTHER, "fixed", 0.0, "元", "固定的其他费用"),
)

# Profit status values.
STATUS_PROFIT = "profit"
STATUS_LOSS = "loss"
STATUS_BREAK_EVEN = "break_even"
STATUS_UNKNOWN = "unknown"

# Placeholders for BOM lines whose product or material is not a known item.
UNKNOWN_PRODUCT = "未知产品"
UNKNOWN_MATERIAL = "未知物料"

# Text of an order's product details: "{name} (编码: {code})" ("code").
PRODUCT_DETAILS_FORMAT = "%s (编码: %s)"

# Ledger note of a sales issue: "销售订单 {order} 出库" ("sales order ... issued").
SALES_ISSUE_NOTE = "销售订单 %s 出库"

# Print sheet text for an order without a label image ("QR code: {id}").
MISSING_LABEL_TEXT = "二维码: "

# Material code prefixes that decide the category of a registered material.
PACKAGING_PREFIX = "PKG"
COMPONENT_PREFIX = "PART"
