SELECT row_id, description,
       CASE WHEN description IS NULL THEN 'Uncategorized'
            WHEN regexp_matches(upper(description), 'GLASS|WOODEN|METAL|CERAMIC') THEN 'Home & Decoration'
            WHEN description ILIKE '%SET%' THEN 'Sets & Bundles'
            WHEN description ILIKE '%BAG%' THEN 'Bags & Accessories'
            WHEN description ILIKE '%BOX%' THEN 'Storage'
            WHEN description ILIKE '%CARD%' THEN 'Stationery'
            WHEN description ILIKE '%CANDLE%' THEN 'Home & Decoration'
            WHEN description ILIKE '%CHRISTMAS%' THEN 'Seasonal'
            WHEN description ILIKE '%HEART%' THEN 'Gifts'
            WHEN description ILIKE '%VINTAGE%' THEN 'Collectibles'
            ELSE 'Other' END AS category
FROM raw_invoice_lines
