from vendaval.cli import main

main()
