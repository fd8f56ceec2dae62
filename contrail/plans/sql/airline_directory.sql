-- The six airline profile fields.
SELECT CarrierCode, Name, domain, logo_url, summary, url FROM airlines
