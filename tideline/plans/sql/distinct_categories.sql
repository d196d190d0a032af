-- Each distinct category once, as an addition.
SELECT DISTINCT true AS is_add, category FROM goods
