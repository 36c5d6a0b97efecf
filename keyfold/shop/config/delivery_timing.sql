-- How often and when an order was scanned. A parcel counts only if its carrier and number are both known.
SELECT
    order_id,
    count(*) AS scan_count,
    count(DISTINCT carrier, tracking_number) AS parcel_count,
    min(event_timestamp) AS first_scan_at,
    max(CASE WHEN delivery_status = 'delivered' THEN event_timestamp END) AS delivered_at,
    :loaded_at AS _loaded_at
FROM {raw_shipment_events}
WHERE order_id IS NOT NULL
GROUP BY order_id
