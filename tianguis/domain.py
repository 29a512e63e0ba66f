"""Domain constants for the price service: channels, regions, price bounds and key columns."""

SHOP_CHANNEL = "tortillerias"
SUPERMARKET_CHANNEL = "autoservicios"
CHANNELS = (SHOP_CHANNEL, SUPERMARKET_CHANNEL)

# Channel codes used in report URLs. "todos" combines both channels in one report.
CHANNEL_CODES = {"tortillerias": 1, "autoservicios": 2, "todos": 3}

# Accepted region values in the catalog.
REGIONS = ("Norte", "Centro-Norte", "Centro", "Occidente", "Sur")

# Staples in the basic food basket, other than tortillas.
BASKET_GOODS = ("huevo", "frijol", "leche", "aceite")

# Inclusive bounds for a plausible price per kilogram.
MIN_PRICE = 1.0
MAX_PRICE = 100.0

# City names are not unique across states, so the key includes the state.
CITY_KEY = ["estado_raw", "ciudad_raw"]
SERIES_KEY = [*CITY_KEY, "canal"]
PRICE_KEY = [*CITY_KEY, "fecha", "canal"]

# A report covers one month and one channel. It is published as sheets, each with its own URL.
REPORT_KEY = ["anio", "mes", "canal"]
SHEET_KEY = [*REPORT_KEY, "source_url"]
