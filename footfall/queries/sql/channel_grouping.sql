WITH arrivals AS (
    SELECT ifnull(traffic_source.source, '(direct)') AS source,
           ifnull(traffic_source.medium, '(none)') AS medium,
           ifnull(traffic_source.name, '(not set)') AS campaign,
           count(*) AS event_rows
    FROM raw_events
    GROUP BY ALL
),
-- The marketing channel of each known medium.
channels(medium, channel) AS (
    VALUES ('cpc', 'Paid'), ('ppc', 'Paid'), ('paid_social', 'Paid'), ('display', 'Paid'),
           ('organic', 'Organic Search'), ('referral', 'Referral'), ('email', 'Email'),
           ('affiliate', 'Affiliate')
)
SELECT source, medium, campaign,
       format('{} / {}', source, medium) AS source_medium,
       ifnull(channel, if(source = '(direct)', 'Direct', 'Other')) AS channel_group,
       event_rows
FROM arrivals LEFT JOIN channels USING (medium)
