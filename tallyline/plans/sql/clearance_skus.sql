-- uses: batch_starts
SELECT sku, min(start) AS effective_at, first(batch ORDER BY start, batch) AS batch,
    count(DISTINCT batch) AS batch_count
FROM clearance_items JOIN batch_starts USING (batch)
WHERE sku IS NOT NULL
GROUP BY sku
