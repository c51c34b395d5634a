"""Business domain constants, spelled exactly as in the source tables and published reports."""

# Order types. Every other value, null included, is a sale.
REFUND = "refund"
RESEND = "resend"

# Platforms with platform-specific rules.
AMAZON = "amazon"
EBAY = "ebay"
WISH = "wish"

# Reporting periods: this month and last month.
CURRENT = "本期"
PRIOR = "上期"

# Stock classes, highest precedence first: aged stock, new listing, moved to clearance, domestic, overseas.
AGED = "特定库龄"
NEW_LISTING = "新品"
CLEARANCE = "当月转清仓"
DOMESTIC = "中仓"
OVERSEAS = "海外仓"

# Values of the developed flag: newly developed, or not.
DEVELOPED = "开发新品"
NOT_DEVELOPED = "非开发新品"

# Sheet names in the developed list: this month and last month.
THIS_MONTH_SHEET = "本月"
LAST_MONTH_SHEET = "上月"

# Sheet names in the aged-stock list: Amazon (keyed by warehouse and SKU) and all other platforms (keyed by SKU).
AMAZON_SHEET = "amazon"
OTHER_PLATFORMS_SHEET = "其他平台"

# Default salesperson for lines with no owner: "unspecified".
UNASSIGNED = "未指定"

# Placeholder values meaning no owner. Accounts: unspecified, unallocated.
# Products: unspecified, not sold, infringing, hazardous.
ACCOUNT_PLACEHOLDERS = ("未指定", "未分配")
PRODUCT_PLACEHOLDERS = ("未指定", "不做", "侵权", "危险品")

# Placeholder values that flag a product as prohibited from sale: infringing, hazardous.
PRODUCT_WARNINGS = ("侵权", "危险品")

# Warehouses whose stock is classified as domestic.
DOMESTIC_WAREHOUSES = ("SH [上海奉贤仓]", "WZC [温州仓]", "SZC [深圳仓]")

# Warehouse groups for the site report. They deliberately differ from the domestic class above.
EAST_CHINA_WAREHOUSES = ("SHZZ [上海中转仓]", "WZC [温州仓]", "SH [上海奉贤仓]")
UK_WAREHOUSES = ("UK [英国仓]", "4PX-UK [4px英国仓]", "4PX-UK-LONDON [4px英国伦敦仓]")
US_WAREHOUSES = ("GSW [古斯美西仓]", "GSE [古斯美东仓]")
SHENZHEN_WAREHOUSES = ("SZC [深圳仓]",)

# Substring of a warehouse name that identifies it as operated by Amazon.
FBA_MARKER = "FBA"

# Platforms that the site report breaks down by site, and the sites that count as UK sites.
PER_SITE_PLATFORMS = ("ebay", "amazon", "shopee")
UK_SITES = ("Amazon.co.uk", "UK")
