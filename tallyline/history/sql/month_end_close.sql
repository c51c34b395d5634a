-- uses: creditable_lines, monthly_owners
WITH kinds AS (
    SELECT period = '上期' AS booked, coalesce(lower(owner), '未指定') AS salesperson,
        coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit,
        EXISTS (
            SELECT 1 FROM net_lines other
            WHERE other.period <> l.period AND other.platform = l.platform AND other.order_code = l.order_code
                AND other.order_code <> '' AND other.paid_at = l.paid_at
                AND other.sku IS NOT DISTINCT FROM l.sku AND other.order_type IS NOT DISTINCT FROM l.order_type
        ) AS twice
    FROM creditable_lines l
    LEFT JOIN (FROM monthly_owners WHERE owner_month = '202401') USING (platform, owner_site, owner_key)
    WHERE paid_at >= TIMESTAMP '2024-01-01' AND paid_at < TIMESTAMP '2024-02-01'
),
sums AS (
    SELECT salesperson,
        sum(if(booked, revenue, 0)) AS booked_revenue, sum(if(booked OR twice, 0, revenue)) AS late_revenue,
        sum(if(twice, if(booked, -revenue, revenue), 0)) AS revenue_correction,
        booked_revenue + late_revenue + revenue_correction AS final_revenue,
        sum(if(booked, profit, 0)) AS booked_profit, sum(if(booked OR twice, 0, profit)) AS late_profit,
        sum(if(twice, if(booked, -profit, profit), 0)) AS profit_correction,
        booked_profit + late_profit + profit_correction AS final_profit
    FROM kinds
    GROUP BY salesperson
)
SELECT salesperson, COLUMNS(* EXCLUDE (salesperson))::DOUBLE FROM sums
