SELECT * FROM cust_master WHERE profession = 'Pilot'
