"""DuckDB SQL equivalent of the dashboard export job."""

from tianguis.plans import reports_sql as reports

_FIGURES_BY_CHANNEL = {
    "current_ranking": reports.CURRENT_RANKING,
    "smoothed_yoy": reports.SMOOTHED_YOY,
    "top_inflation": reports.TOP_INFLATION,
}
FIGURES = {
    "national_trend": reports.NATIONAL_TREND,
    "current_snapshot": reports.CURRENT_SNAPSHOT,
    "municipality_price": reports.MUNICIPALITY_PRICE,
    "city_list": reports.CITY_LIST,
    "channel_trend": reports.CHANNEL_TREND,
    "gap_over_time": reports.GAP_OVER_TIME,
    "current_gap": reports.CURRENT_GAP,
} | {
    f"{name}_{channel}": sql.replace(
        "WHERE canal = 'tortillerias'", f"WHERE canal = '{channel}'"
    )
    for name, sql in _FIGURES_BY_CHANNEL.items()
    for channel in ("tortillerias", "autoservicios")
}

DASHBOARD_EXPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS figure, count(*) AS n_rows FROM ({sql})"
    for name, sql in FIGURES.items()
)
