-- uses: fct_funnel
SELECT device_category, countif(began_checkout)::BIGINT AS checkouts,
       median(sec_cart_to_checkout) AS median_cart_to_checkout,
       median(sec_shipping_to_payment) AS median_shipping_to_payment,
       median(sec_checkout_to_purchase) AS median_checkout_to_purchase
FROM fct_funnel
GROUP BY ALL
