SELECT clientId, visitId,
       CASE WHEN device.deviceCategory = 'mobile' THEN 1 ELSE 0 END AS is_mobile,
       CASE WHEN device.deviceCategory = 'desktop' THEN 1 ELSE 0 END AS is_desktop,
       CASE WHEN device.deviceCategory = 'tablet' THEN 1 ELSE 0 END AS is_tablet
FROM web_sessions
