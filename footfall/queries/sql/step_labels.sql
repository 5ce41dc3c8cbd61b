-- The eight funnel steps in order.
SELECT unnest(range(8)) AS step_order,
       unnest(['Session', 'Product view', 'Add to cart', 'View cart', 'Begin checkout',
               'Shipping info', 'Payment info', 'Purchase']) AS step
