SELECT wh_id, row_number() OVER (PARTITION BY wh_id ORDER BY mov_id) AS move_no, mov_id, concat(
    '<Move><WhCode>', wh_code.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
    '</WhCode><SkuCode>', sku_code.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
    '</SkuCode><QtyChange>', qty_change, '</QtyChange><Reason>',
    reason.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), '</Reason></Move>'
) AS move_xml
FROM current_movements JOIN warehouses USING (wh_id) JOIN current_skus USING (sku_id)
