"""Table definitions for the retail warehouse. Amounts are in each order's currency."""

from starloom.sources.tables import Table

LANDING = "commerce_landing"
STAGING = "commerce_staging"
CLEAN = "commerce_clean"
STAR = "commerce_dw"
REPORTS = "commerce_reports"
EXPLORATION = "commerce_exploration"
REJECTS = "commerce_rejects"

_COUNTRY_DETAIL_COLUMNS = (
    "subregion STRING, population BIGINT, currency_code STRING, currency_name STRING"
)
_PERSON_COLUMNS = (
    "first_name STRING, last_name STRING, email STRING, gender STRING, birth_date DATE"
)
_AGE_COLUMNS = (
    "age SMALLINT COMMENT 'Completed years on the reporting day', age_group STRING"
)
_ACCOUNT_COLUMNS = "signup_date DATE, loyalty_tier STRING"
_PRODUCT_COLUMNS = """product_id BIGINT NOT NULL, product_name STRING NOT NULL, category STRING,
    subcategory STRING, brand STRING, supplier STRING, sku STRING,
    unit_price DECIMAL(10,2) COMMENT 'List price', cost_price DECIMAL(10,2)"""
_ORDER_COLUMNS = """status STRING, payment_method STRING, currency_code STRING,
    shipping_cost DECIMAL(8,2)"""
_LINE_COLUMNS = """quantity INT NOT NULL, unit_price DECIMAL(10,2) COMMENT 'Price charged',
    discount_pct DECIMAL(5,2) COMMENT '10 means 10%'"""

RATE_PAYLOADS = Table(
    LANDING,
    "rate_payloads",
    "Exchange rate responses as fetched.",
    "payload_id BIGINT NOT NULL, fetched_at TIMESTAMP NOT NULL, body STRING",
)

COUNTRIES = Table(
    STAGING,
    "shop_countries",
    "The shop's country list as exported.",
    f"""row_id BIGINT NOT NULL, country_code STRING, country_name STRING, region STRING,
    {_COUNTRY_DETAIL_COLUMNS}""",
)
CURRENCIES = Table(
    STAGING,
    "shop_currencies",
    "The history of exchange rates as exported.",
    "row_id BIGINT NOT NULL, currency_code STRING, rate_per_usd DECIMAL(18,6), rate_date STRING",
)
CUSTOMERS = Table(
    STAGING,
    "shop_customers",
    "One row per customer and export; the latest export is current.",
    f"""customer_id BIGINT NOT NULL, {_PERSON_COLUMNS}, {_ACCOUNT_COLUMNS}, country_code STRING, city STRING,
    exported_at TIMESTAMP NOT NULL""",
)
PRODUCTS = Table(
    STAGING,
    "shop_products",
    "The product catalogue as exported.",
    f"{_PRODUCT_COLUMNS}, weight_kg DECIMAL(6,3), is_active BOOLEAN",
)
ORDERS = Table(
    STAGING,
    "shop_orders",
    "Order headers as exported; an order may have been sent more than once.",
    f"""order_id BIGINT NOT NULL, customer_id BIGINT, order_date STRING, ship_date STRING,
    {_ORDER_COLUMNS}""",
)
ORDER_ITEMS = Table(
    STAGING,
    "shop_order_items",
    "Order lines as exported. They have no key, so equal rows are separate lines.",
    f"order_id BIGINT NOT NULL, product_id BIGINT, {_LINE_COLUMNS}",
)
CURRENT_RATES = Table(
    STAGING,
    "currency_rates",
    "The newest rate of each currency, live if possible.",
    """currency_code STRING NOT NULL, rate_per_usd DECIMAL(18,6) NOT NULL, rate_date DATE NOT NULL,
    source STRING NOT NULL COMMENT 'live or fallback'""",
)

CLEAN_COUNTRIES = Table(
    CLEAN,
    "countries",
    "One normalised row per valid country code.",
    f"""country_code STRING NOT NULL, row_id BIGINT NOT NULL, country_name STRING NOT NULL,
    region STRING NOT NULL, {_COUNTRY_DETAIL_COLUMNS}""",
    csv_copy=True,
)
CLEAN_CURRENCIES = Table(
    CLEAN,
    "currencies",
    "The latest valid rate of each currency, with extreme rates capped.",
    """currency_code STRING NOT NULL, rate_date DATE NOT NULL, raw_rate DECIMAL(18,6) NOT NULL,
    rate_per_usd DECIMAL(18,6) NOT NULL, was_capped BOOLEAN NOT NULL""",
    csv_copy=True,
)
CLEAN_PRODUCTS = Table(
    CLEAN,
    "products",
    "One validly priced product per SKU, with extreme prices capped.",
    f"{PRODUCTS.columns}, was_capped BOOLEAN NOT NULL, gross_margin_pct DECIMAL(18,2)",
    csv_copy=True,
)
CLEAN_CUSTOMERS = Table(
    CLEAN,
    "customers",
    "One current customer per valid e-mail address.",
    f"""customer_id BIGINT NOT NULL, full_name STRING NOT NULL, {_PERSON_COLUMNS}, {_AGE_COLUMNS}, {_ACCOUNT_COLUMNS},
    country_code STRING, city STRING""",
    csv_copy=True,
)
CLEAN_ORDERS = Table(
    CLEAN,
    "orders",
    "One row per dated order of a known customer.",
    f"""order_id BIGINT NOT NULL, customer_id BIGINT NOT NULL, order_date DATE NOT NULL,
    ship_date DATE, {_ORDER_COLUMNS}, order_year SMALLINT, order_quarter SMALLINT,
    order_month SMALLINT, order_week SMALLINT COMMENT 'ISO week',
    order_dow SMALLINT COMMENT 'Monday is 1', days_to_ship SMALLINT""",
    csv_copy=True,
)
CLEAN_ORDER_ITEMS = Table(
    CLEAN,
    "order_items",
    "The priced lines of known orders and products, with revenue, cost and margin.",
    f"""{ORDER_ITEMS.columns}, line_gross DECIMAL(18,2), discount_amt DECIMAL(18,2),
    line_net DECIMAL(18,2), line_cost DECIMAL(18,2), line_margin DECIMAL(18,2),
    margin_pct DECIMAL(18,2)""",
    csv_copy=True,
)

# Maps each export to its clean table, in dependency order (parent tables first).
CLEAN_TABLE_BY_EXPORT = {
    COUNTRIES: CLEAN_COUNTRIES,
    CURRENCIES: CLEAN_CURRENCIES,
    PRODUCTS: CLEAN_PRODUCTS,
    CUSTOMERS: CLEAN_CUSTOMERS,
    ORDERS: CLEAN_ORDERS,
    ORDER_ITEMS: CLEAN_ORDER_ITEMS,
}
EXPORTS = tuple(CLEAN_TABLE_BY_EXPORT)
STAR_EXPORTS = (COUNTRIES, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS)
REJECTS_TABLE_BY_EXPORT = {
    export: Table(
        REJECTS,
        clean_table.name,
        f"Rows of {export.name} that cleaning refused, with the reason.",
        f"{export.columns}, reason STRING NOT NULL",
    )
    for export, clean_table in CLEAN_TABLE_BY_EXPORT.items()
}

DIM_DATE = Table(
    STAR,
    "dim_date",
    "One row per day of the retail calendar.",
    """date_key INT NOT NULL COMMENT 'YYYYMMDD', full_date DATE NOT NULL,
    day_of_week SMALLINT NOT NULL COMMENT 'Monday is 1', day_name STRING NOT NULL,
    day_of_month SMALLINT NOT NULL, day_of_year SMALLINT NOT NULL,
    week_of_year SMALLINT NOT NULL COMMENT 'ISO week', month_number SMALLINT NOT NULL,
    month_name STRING NOT NULL, month_short STRING NOT NULL, quarter SMALLINT NOT NULL,
    quarter_name STRING NOT NULL, year SMALLINT NOT NULL, fiscal_year SMALLINT NOT NULL,
    is_weekend BOOLEAN NOT NULL, is_holiday BOOLEAN, season STRING NOT NULL""",
    key="date_key",
    unique=("full_date",),
)
DIM_LOCATION = Table(
    STAR,
    "dim_location",
    "One row per country code.",
    f"""location_key BIGINT NOT NULL, country_code STRING NOT NULL, country_name STRING NOT NULL,
    region STRING NOT NULL, {_COUNTRY_DETAIL_COLUMNS}""",
    key="location_key",
    unique=("country_code",),
)
DIM_CUSTOMER = Table(
    STAR,
    "dim_customer",
    "The current state of each customer (type 1), linked to a location.",
    f"""customer_key BIGINT NOT NULL, customer_id BIGINT NOT NULL, full_name STRING NOT NULL,
    {_PERSON_COLUMNS}, {_AGE_COLUMNS}, {_ACCOUNT_COLUMNS}, location_key BIGINT, city STRING""",
    key="customer_key",
    unique=("customer_id",),
    references={"location_key": DIM_LOCATION},
)
DIM_PRODUCT = Table(
    STAR,
    "dim_product",
    "One row per product, within its category and subcategory.",
    f"""product_key BIGINT NOT NULL, {_PRODUCT_COLUMNS}, gross_margin_pct DECIMAL(18,2),
    weight_kg DECIMAL(6,3), is_active BOOLEAN""",
    key="product_key",
    unique=("product_id",),
)
DIM_PAYMENT = Table(
    STAR,
    "dim_payment",
    "One row per payment method seen in orders.",
    """payment_key BIGINT NOT NULL, payment_method STRING NOT NULL, payment_type STRING NOT NULL,
    is_digital BOOLEAN NOT NULL""",
    key="payment_key",
    unique=("payment_method",),
)

_HEADER_COLUMNS = """order_id BIGINT NOT NULL, order_date_key INT, ship_date_key INT, customer_key BIGINT,
    location_key BIGINT COMMENT 'Where the customer lives', payment_key BIGINT,
    order_status STRING, currency_code STRING,
    shipping_cost DECIMAL(8,2) COMMENT 'For the whole order', days_to_ship SMALLINT"""
_HEADER_FOREIGN_KEYS = {
    "order_date_key": DIM_DATE,
    "ship_date_key": DIM_DATE,
    "customer_key": DIM_CUSTOMER,
    "location_key": DIM_LOCATION,
    "payment_key": DIM_PAYMENT,
}

FACT_SALES = Table(
    STAR,
    "fact_sales",
    "One row per order line. Lines without a header stay, with null header fields.",
    f"""sales_key BIGINT NOT NULL, {_HEADER_COLUMNS}, product_key BIGINT, {_LINE_COLUMNS},
    discount_amt DECIMAL(18,2), line_gross DECIMAL(18,2), line_net DECIMAL(18,2),
    line_cost DECIMAL(18,2), line_margin DECIMAL(18,2), margin_pct DECIMAL(18,2),
    order_year SMALLINT""",
    key="sales_key",
    references={**_HEADER_FOREIGN_KEYS, "product_key": DIM_PRODUCT},
    partition_by="order_year",
    lookup_keys=("order_date_key", "customer_key", "order_id", "product_key"),
)
FACT_ORDERS = Table(
    STAR,
    "fact_orders",
    "One row per order, with totals over its lines; these are null if it has none.",
    f"""order_fact_key BIGINT NOT NULL, {_HEADER_COLUMNS}, num_line_items BIGINT, total_quantity BIGINT,
    gross_revenue DECIMAL(18,2), total_discount DECIMAL(18,2), net_revenue DECIMAL(18,2),
    total_cost DECIMAL(18,2), gross_margin DECIMAL(18,2), order_year SMALLINT""",
    key="order_fact_key",
    unique=("order_id",),
    references=_HEADER_FOREIGN_KEYS,
    partition_by="order_year",
    lookup_keys=("order_date_key", "customer_key", "order_id"),
)
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_CUSTOMER, DIM_PRODUCT, DIM_PAYMENT)
FACTS = (FACT_SALES, FACT_ORDERS)
STAR_TABLES = DIMENSIONS + FACTS

CUSTOMER_MASTER = Table(
    STAR,
    "dim_customer_master",
    "The current state of each customer, kept by merges under keys that never change.",
    f"customer_key BIGINT NOT NULL, {CUSTOMERS.columns}, first_exported_at TIMESTAMP NOT NULL",
    lookup_keys=("customer_id",),
    merge_key=("customer_id",),
)
CUSTOMER_HISTORY = Table(
    STAR,
    "dim_customer_history",
    "Every exported version of each customer (type 2), with the period in which it was current.",
    f"""version_key BIGINT NOT NULL, {CUSTOMERS.columns},
    superseded_at TIMESTAMP COMMENT 'Null for the current version'""",
    key="version_key",
)
SALES_LINES = Table(
    STAR,
    "sales_lines",
    "Every order line with its order's date and customer, laid out for lookups.",
    f"""{ORDER_ITEMS.columns}, line_net DECIMAL(18,2), customer_id BIGINT, order_date DATE,
    order_year SMALLINT""",
    partition_by="order_year",
    lookup_keys=("order_date", "customer_id", "order_id", "product_id"),
)
