SELECT * FROM labelled_orders NATURAL JOIN order_item_rollup
