-- Regular customers of each tenant.
SELECT business_id, id, name, phone, address, vehicle_type, notes
FROM customers WHERE business_id IS NOT NULL AND customer_type = 'Regular Customer'
