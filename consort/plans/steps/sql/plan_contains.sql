SELECT instance_id, subscription_plan_name, ${on_covered_plan} AS is_covered FROM products
