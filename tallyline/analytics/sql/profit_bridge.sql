-- uses: comparable_lines
WITH lines AS (
    SELECT *, coalesce(is_sale AND sku IS NOT NULL AND profit IS NOT NULL AND quantity > 0, false) AS countable
    FROM comparable_lines
),
per_sku AS (
    SELECT salesperson,
        (sum(quantity) FILTER (period = '上期'))::DOUBLE AS old_units,
        (sum(profit) FILTER (period = '上期'))::DOUBLE AS old_profit,
        (sum(quantity) FILTER (period = '本期'))::DOUBLE AS new_units,
        (sum(profit) FILTER (period = '本期'))::DOUBLE AS new_profit
    FROM lines
    WHERE countable
    GROUP BY salesperson, sku
),
effects AS (
    SELECT salesperson, fsum((new_units - old_units) * old_profit / old_units) AS volume,
        fsum(new_profit - new_units * old_profit / old_units) AS margin,
        fsum(new_profit) FILTER (old_units IS NULL) AS gained, fsum(-old_profit) FILTER (new_units IS NULL) AS lost
    FROM per_sku
    GROUP BY salesperson
),
profits AS (
    SELECT salesperson, sum(profit) FILTER (period = '上期') AS earlier, sum(profit) FILTER (period = '本期') AS later,
        sum(if(period = '本期', profit, -profit)) FILTER (NOT countable) AS other
    FROM lines
    GROUP BY salesperson
)
SELECT salesperson, coalesce(earlier, 0)::DOUBLE AS prior_profit, coalesce(volume, 0) AS volume_effect,
    coalesce(margin, 0) AS margin_effect, coalesce(gained, 0) AS gained_effect, coalesce(lost, 0) AS lost_effect,
    coalesce(other, 0)::DOUBLE AS other_effect, coalesce(later, 0)::DOUBLE AS current_profit
FROM profits LEFT JOIN effects USING (salesperson)
