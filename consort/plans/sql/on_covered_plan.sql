-- Expression: whether a product's plan name holds the plan token.
regexp_matches(subscription_plan_name, '[FfＦｆ][BbＢｂ]')
